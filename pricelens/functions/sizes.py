"""Extract bottle sizes and pack counts from product names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.columns import ColumnOrName

# Millilitres per unit. The ounce is the US fluid ounce.
_MILLILITRES_PER_UNIT = {"ml": 1.0, "cl": 10.0, "l": 1000.0, "oz": 29.5735}


def build_measure_pattern(*units: str) -> str:
    """Build a regex for a standalone measure: a number (group 1) and one of ``units`` (group 2)."""
    return (
        rf"(?i)(?<![a-z0-9.])([0-9]++(?:\.[0-9]++)?) *+({'|'.join(units)})(?![a-z0-9])"
    )


VOLUME_PATTERN = build_measure_pattern(*_MILLILITRES_PER_UNIT)
PACK_PATTERN = build_measure_pattern("pk", "pack")


def extract_measure(name: ColumnOrName, pattern: str) -> Column:
    """Extract the number from the first ``build_measure_pattern`` match, or null if none."""
    return F.regexp_extract(name, pattern, 1).try_cast("double")


def extract_volume_ml(name: ColumnOrName) -> Column:
    """Extract the volume per container in millilitres, or null if the name has no volume."""
    unit = F.lower(F.regexp_extract(name, VOLUME_PATTERN, 2))
    factors = F.map_from_arrays(
        F.lit(list(_MILLILITRES_PER_UNIT)), F.lit(list(_MILLILITRES_PER_UNIT.values()))
    )
    return extract_measure(name, VOLUME_PATTERN) * F.try_element_at(factors, unit)


def extract_pack_count(name: ColumnOrName) -> Column:
    """Extract the number of containers per pack, defaulting to 1."""
    return F.coalesce(extract_measure(name, PACK_PATTERN), F.lit(1.0))
