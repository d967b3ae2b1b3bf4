"""Which stored bars later fetches revise, and what that does to the features after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.features import LONG_FRAME, gold_features
from marketframe.schemas import BAR_COLUMNS, GOLD_COLUMNS, KEY_COLUMNS

INSERTED, UPDATED, KEPT = "inserted", "updated", "kept"


def affected_rows(stored: DataFrame, fetched: DataFrame, frame: int = LONG_FRAME) -> DataFrame:
    """The gold rows that ``fetched`` bars, one per symbol and date, add to or change
    in ``stored``, each with its action.

    The merged history holds every stored or fetched day, with the fetched values where
    there are any. A day is changed if it is new or one of its values differs, a stored
    NULL included. Its features reach ``frame`` rows further: the longest frame has
    ``frame`` returns, and the oldest of them needs the close before it.

    Only one bar per day and source is shuffled, once, by symbol; the merge of the two
    sources, the reach of each change and the features all use that partitioning.
    """
    values = F.struct(*[F.col(c) for c in BAR_COLUMNS if c not in KEY_COLUMNS])
    old = stored.select(*KEY_COLUMNS, values.alias("old"))
    new = fetched.select(*KEY_COLUMNS, values.alias("new"))
    days = old.unionByName(new, allowMissingColumns=True).repartition("symbol").groupBy(*KEY_COLUMNS)
    merged = days.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("old", "new")])
    changed = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    reach = Window.partitionBy("symbol").orderBy("date").rowsBetween(-frame, 0)
    action = F.when(F.max(changed).over(reach), F.when(F.col("old").isNull(), INSERTED).otherwise(UPDATED))
    history = merged.withColumn("action", action).select(*KEY_COLUMNS, F.coalesce("new", "old").alias("bar"), "action")
    gold = gold_features(history.select(*KEY_COLUMNS, "bar.*", "action"), carry=("action",))
    return gold.where("action IS NOT NULL").select(*GOLD_COLUMNS, "action")
