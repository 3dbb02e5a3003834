"""Fuel consumption and cost by aircraft type."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Planning assumptions: the early 2017 kerosene price, plus consumption (hourly burn divided by
# cruising speed) and tank capacity for the Sukhoi Superjet (SU9) and the Boeing 737-300 (733).
ROUBLES_PER_KG = 39
LITRES_PER_KG = 1.25
LITRES_PER_KM = {"SU9": 1864 / 830 * 1.25, "733": 2600 / 807}
TANK_LITRES = {"SU9": 15805, "733": 20102}


@dataclass(frozen=True)
class FuelModel:
    """Fuel parameters by aircraft code. Consumption and capacity default to 0 for unknown types.

    The expressions read the columns ``aircraft_code`` and ``route_length``.
    """

    roubles_per_kg: float = ROUBLES_PER_KG
    litres_per_kg: float = LITRES_PER_KG
    litres_per_km: Mapping[str, float] = field(default_factory=LITRES_PER_KM.copy)
    tank_litres: Mapping[str, int] = field(default_factory=TANK_LITRES.copy)

    @property
    def roubles_per_litre(self) -> float:
        return self.roubles_per_kg / self.litres_per_kg

    def is_known(self) -> Column:
        """Check whether the row's aircraft type has a consumption rate."""
        return F.col("aircraft_code").isin(list(self.litres_per_km))

    def burn(self) -> Column:
        """Return the fuel consumption in litres per km."""
        return _lookup_by_aircraft_code(self.litres_per_km).cast("double")

    def tank(self) -> Column:
        """Return the tank capacity in litres."""
        return _lookup_by_aircraft_code(self.tank_litres).cast("int")

    def litres(self) -> Column:
        """Return the planned fuel for the route in litres."""
        return F.col("route_length") * self.burn()

    def cost(self) -> Column:
        """Return the planned fuel cost for the route in roubles."""
        return self.litres() * self.roubles_per_litre


DEFAULT_FUEL_MODEL = FuelModel()


def _lookup_by_aircraft_code(values_by_code: Mapping[str, float]) -> Column:
    lookup_expr = F.lit(0)
    for code, value in values_by_code.items():
        lookup_expr = F.when(F.col("aircraft_code") == code, value).otherwise(
            lookup_expr
        )
    return lookup_expr
