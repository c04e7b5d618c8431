"""Stream-stream join of receipts and weather readings, which may arrive in either order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.temperatures import PROMO_THRESHOLD_C
from tillcast.operators.preparation import CELL_DAY_KEY, cell_position
from tillcast.operators.promotion import with_promo
from tillcast.operators.report import DEFAULT_RULES, MatchRules
from tillcast.sources.partitioned import read_folders
from tillcast.sources.scratch import held
from tillcast.sources.watched import StreamSource
from tillcast.streams.history import HistoryTable
from tillcast.streams.running import RunConfig

_RECEIPT_COLUMNS = ("receipt_id", "id", "date_time")
_PAIRS_SCHEMA = (
    "receipt_id string, id string, date_time timestamp_ntz, lat double, lng double,"
    " avg_tmpr_c double, promo_cold_drinks boolean"
)


def start_receipt_weather_join(
    receipts: StreamSource,
    weather: StreamSource,
    output: str,
    history_path: str,
    run: RunConfig,
    rules: MatchRules = DEFAULT_RULES,
    *,
    threshold_c: float = PROMO_THRESHOLD_C,
) -> StreamingQuery:
    """Join receipts to warm readings, appending each pair to ``output`` once both have arrived.

    Either side may arrive months late, so both are retained in a Parquet table at
    ``history_path``. Each micro-batch is joined against the affected days. Unlike a state store
    join, this batch join can broadcast a small side and split a skewed cell.
    """
    history = HistoryTable(history_path, dated_by="date", keyed_by=CELL_DAY_KEY)
    sales = receipts.transform(
        lambda df: rules.receipts(df).select(*CELL_DAY_KEY, *_RECEIPT_COLUMNS)
    )
    warm_readings = weather.transform(
        lambda df: rules.warm_readings(df).select(*CELL_DAY_KEY, "avg_tmpr_c")
    )

    def append_pairs(
        batch_id: int, new_sales_df: DataFrame, new_readings_df: DataFrame
    ) -> None:
        # A non-null temperature distinguishes readings from receipts.
        with held(
            new_sales_df.unionByName(new_readings_df, allowMissingColumns=True)
        ) as batch_df:
            history_df = history.before(batch_df, batch_id)
            pairs_df = _pairs(batch_df, history_df.union(batch_df)).union(
                _pairs(history_df, batch_df)
            )
            with_coords_df = pairs_df.select(
                *_RECEIPT_COLUMNS, *cell_position(rules.places), "avg_tmpr_c"
            )
            flagged_df = with_promo(with_coords_df, threshold_c)
            flagged_df.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
            history.append(batch_df, batch_id)

    return run.for_each_batch(
        append_pairs, [sales, warm_readings], [output, history_path]
    )


def read_receipt_weather_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the receipt-weather pairs joined so far."""
    return read_folders(spark, output, "batch_id=*", _PAIRS_SCHEMA).drop("batch_id")


def _pairs(receipt_source_df: DataFrame, reading_source_df: DataFrame) -> DataFrame:
    receipts_df = receipt_source_df.filter("avg_tmpr_c IS NULL").select(
        *CELL_DAY_KEY, *_RECEIPT_COLUMNS
    )
    readings_df = reading_source_df.filter("avg_tmpr_c IS NOT NULL").select(
        *CELL_DAY_KEY, "avg_tmpr_c"
    )
    return receipts_df.join(readings_df, list(CELL_DAY_KEY))
