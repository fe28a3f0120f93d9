"""The raw event format shared by all sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

# Defaults for metadata columns that do not apply to a row's source.
_SOURCE_METADATA_DEFAULTS = {
    "source_topic": "",
    "source_partition": -1,
    "source_offset": -1,
    "source_object": "",
    "source_row_number": 0,
    "ingest_run_id": "",
}


def as_raw_events(df: DataFrame, source: str, **columns: Column) -> DataFrame:
    """Select ``columns`` and default source metadata as raw events, without ``ingest_seq``."""
    metadata = {
        name: lit(value)
        for name, value in {**_SOURCE_METADATA_DEFAULTS, "source": source}.items()
    }
    return df.select(
        *[value.alias(name) for name, value in (metadata | columns).items()]
    )
