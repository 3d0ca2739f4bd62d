"""Table-level operators shared by the cleaning, collection and analysis steps."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trialrisk import rules
from trialrisk.functions import columns as C
from trialrisk.session import run_dir


class EmptyInputError(RuntimeError):
    """Raised when a step that must produce rows finds none."""


def normalize_na_tokens(df: DataFrame, tokens: Iterable[str] = rules.NA_TOKENS) -> DataFrame:
    """Turn whole-field missing-value tokens into null in every text column.

    Matching is exact and case-sensitive; other values, nulls included, are
    unchanged, so applying it twice equals applying it once.
    """
    tokens = list(tokens)
    if not tokens:
        return df
    # Written as SQL text: one expression per column instead of one small
    # object per token, which keeps building the plan cheap.
    listed = ", ".join(_sql_string(t) for t in tokens)
    out = []
    for field in df.schema.fields:
        name = _sql_name(field.name)
        if isinstance(field.dataType, StringType):
            out.append(F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END").alias(field.name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def filter_cohort(
    df: DataFrame,
    not_null: Sequence[str] = (),
    equals: dict[str, object] | None = None,
    exclude: dict[str, object] | None = None,
) -> DataFrame:
    """Row filter of the analyses: ``IS NOT NULL``, ``=`` and ``!=`` joined by AND."""
    cond: Column = F.lit(True)
    for name in not_null:
        cond = cond & F.col(name).isNotNull()
    for name, value in (equals or {}).items():
        cond = cond & (F.col(name) == F.lit(value))
    for name, value in (exclude or {}).items():
        cond = cond & (F.col(name) != F.lit(value))
    return df.filter(cond)


def rate_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    flag: str = "terminated_flag",
    total: str = "total_trials",
    flagged: str = "terminated_trials",
    rate: str = "termination_rate_pct",
) -> DataFrame:
    """Per group: row count, flag sum and the flagged share in percent (one decimal)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(total), F.sum(F.col(flag)).cast("bigint").alias(flagged))
        .withColumn(rate, C.percent(F.col(flagged), F.col(total)))
    )


def exact_mean(value: str, scale: int = 1) -> Column:
    """Aggregate: the mean of the non-null values, which no order of the rows changes.

    Doubles are summed as decimals, whose sum is exact; only values of 10 to
    the 14 or more, which don't fit, are added as doubles.
    """
    exact = F.col(value).try_cast("decimal(28,14)")
    beyond = F.sum(F.when(exact.isNull(), F.col(value)))
    total = F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(beyond, F.lit(0.0))
    return F.round(F.try_divide(total, F.count(value)), scale)


def mean_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str,
    mean: str,
    count: str = "n_trials",
) -> DataFrame:
    """Per group over rows with a value: mean to one decimal and the row count."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(exact_mean(value).alias(mean), F.count(F.lit(1)).alias(count))
    )


def count_by(df: DataFrame, keys: Sequence[str | Column], alias: str = "n_trials") -> DataFrame:
    """Row count per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def share_within(
    df: DataFrame, count: str, partition: Sequence[str], alias: str = "share_pct"
) -> DataFrame:
    """Share of ``count`` in its partition's total, in percent to one decimal.

    The input is an aggregate (few rows per partition), so the window only
    sorts grouped rows, never raw ones.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*partition)
    return df.withColumn(alias, C.percent(F.col(count), F.sum(F.col(count)).over(w)))


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first whole row per key under ``order_by``; null keys form one group.

    Implemented as a grouped minimum over a struct that leads with the order
    columns, so it runs as a partial (map-side) aggregation: a hot key is
    reduced to one row per task before the shuffle, never gathered whole.
    """
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    packed = F.struct(
        *[oc.alias(f"_o{i}") for i, oc in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in payload],
    )
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col("_first." + c).alias(c) for c in payload]).select(*df.columns)


def order_by_metric(df: DataFrame, metric: str, tie_break: Sequence[str]) -> DataFrame:
    """Descending by ``metric``, then ascending by the tie-break columns."""
    return df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_break])


def order_by_ordinal(
    df: DataFrame,
    col: str,
    order: Sequence[str],
    leading: Sequence[str] = (),
    unlisted_first: bool = True,
    trailing: Sequence[Column] = (),
) -> DataFrame:
    """Sort by a given label order, optionally after leading keys."""
    unlisted = -1 if unlisted_first else len(order)
    return df.orderBy(
        *[F.col(c).asc_nulls_first() for c in leading],
        C.ordinal(F.col(col), order, unlisted),
        *trailing,
    )


def order_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on several keys, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys])


def union_tagged(frames_by_term: dict[str, DataFrame], term_col: str = "search_term") -> DataFrame:
    """Concatenate per-term frames, duplicates kept, tagging rows with their term and its rank.

    The rank is the term's position in ``frames_by_term`` (from 1), so the
    first term listed has priority when rows are later deduplicated.
    """
    out = None
    for rank, (term, df) in enumerate(frames_by_term.items(), start=1):
        tagged = df.withColumns({term_col: F.lit(term), "term_rank": F.lit(rank)})
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise EmptyInputError("no frames to concatenate")
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the session's shared folder and read it back.

    The table is computed once however often it is used, and the planner
    knows its size, so it broadcasts a small one and shuffles a large one.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
