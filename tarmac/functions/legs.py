"""Choice of the operating leg and remote airport of a feed record.

A record lists the operating flight and its codeshares: for arrivals the
operating leg is the last entry, for departures the first. Arrivals list
their stops in ``origin`` (the last one precedes the hub); departures list
them in ``destination`` (the first one follows the hub).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def operating_leg(arrival: Column | str, flight: Column | str) -> Column:
    """The operating ``{no, airline}`` entry; null for an empty array or a null direction."""
    arrival, flight = _col(arrival), _col(flight)
    return (F.when(arrival, F.try_element_at(flight, F.lit(-1)))
             .when(~arrival, F.try_element_at(flight, F.lit(1))))


def leg_origin(arrival: Column | str, origin: Column | str, hub: Column | str) -> Column:
    arrival = _col(arrival)
    return F.when(arrival, F.try_element_at(_col(origin), F.lit(-1))).when(~arrival, _col(hub))


def leg_destination(arrival: Column | str, destination: Column | str, hub: Column | str) -> Column:
    arrival = _col(arrival)
    return F.when(arrival, _col(hub)).when(~arrival, F.try_element_at(_col(destination), F.lit(1)))


def carrier_code(flight_num: Column | str) -> Column:
    """The IATA code: the first two characters of the flight number."""
    return F.substring(_col(flight_num), 1, 2)
