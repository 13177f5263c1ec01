"""Masking rules for tables shared outside the team. They apply only when a load opts in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import named
from landfall.functions.times import utc_day
from landfall.operators.stamping import stamp_fields


def mask_sources(hits: DataFrame) -> DataFrame:
    """Null out the infected host's IP in each sinkhole hit and add `age_days` as of the load date."""
    (load_time_col,) = stamp_fields(hits)
    is_date = hits.schema[load_time_col].dataType.typeName() == "date"
    load_date = named(load_time_col) if is_date else utc_day(named(load_time_col))
    age_days = F.datediff(load_date, utc_day("hit_at"))
    return hits.withColumns(
        {"src_ip": F.lit(None).cast("string"), "age_days": age_days}
    )
