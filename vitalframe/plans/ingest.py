"""Extract and load: keyed merge, full refresh, cursor loads, exports, samples.

Merges run against the versioned :class:`~vitalframe.sources.store.TableStore`:
the buckets that a batch touches are written anew and published only after the
write succeeds, so a failed or stopped load leaves the stored table intact.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.latest import latest_per_key
from ..schemas import SOURCE_TABLES, TableSpec
from ..session import Scratch
from ..sources.files import write_export
from ..sources.store import StaleVersion, TableStore, new_load_id
from ..sources.tables import read_table

log = logging.getLogger(__name__)

# A merge cuts a table into buckets of about this many rows, and into at least
# so many buckets; it cuts anew once they hold four times as many.
BUCKET_ROWS, LEAST_BUCKETS = 2_000_000, 8


class LoadError(RuntimeError):
    """Raised after a load has recorded which tables failed."""


# --- batch preparation --------------------------------------------------------------


def dedupe_by_key(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per primary key: the highest cursor wins (NULL lowest), then the
    greatest remaining columns in table order (NULL lowest, text by code point).

    The choice is a total order over whole rows, so it does not depend on the
    input order, and exact copies collapse to one row.
    """
    rest = [c for c in spec.non_key_columns if c != spec.cursor]
    picked = latest_per_key(batch, [spec.primary_key], [spec.cursor], rest)
    return picked.select(*spec.columns)


def upsert(target: DataFrame, batch_latest: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is absent from the batch, plus every batch row.

    Adds ``_origin`` ('kept', 'updated' or 'inserted').
    """
    batch_keys = batch_latest.select(*keys)
    kept = target.join(batch_keys, keys, "left_anti").withColumn("_origin", F.lit("kept"))
    stored = target.select(*keys).join(batch_keys, keys, "left_semi").distinct().withColumn("_stored", F.lit(True))
    incoming = batch_latest.join(stored, keys, "left").select(
        *batch_latest.columns,
        F.when(F.col("_stored"), F.lit("updated")).otherwise(F.lit("inserted")).alias("_origin"))
    return kept.unionByName(incoming)


# --- loads into the store -----------------------------------------------------------


def bucket_number(keys: list[str], buckets: list) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(len(buckets)))


def stored_rows(store: TableStore, name: str, schema: T.StructType, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The buckets of a stored table that may hold a key of ``wanted``; all of it if it has no buckets."""
    buckets = store.buckets(name)
    if buckets is None:
        return store.read(name, schema)
    return store.read(name, schema, [r.b for r in wanted.select(bucket_number(keys, buckets).alias("b")).distinct().collect()])


def replace_rows(store: TableStore, name: str, latest: DataFrame, keys: list[str], load_id: str,
                 combine: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = upsert) -> dict:
    """Put the rows of ``latest`` in place of the stored rows with the same keys, and publish.

    The table is kept in buckets by key, and only buckets that get a row are
    read and written.  ``latest`` should be stored, as it is read several times.
    ``combine`` makes the new rows of those buckets from the stored ones, the
    latest ones and the keys; it says in ``_origin`` where each row comes from.
    Returns ``keys_inserted``, ``keys_updated`` and ``rows_after``.
    """
    n = latest.count()
    if not n and not store.exists(name):
        store.write_table(name, latest, load_id)
    while True:
        base, buckets = store.current_path(name), store.buckets(name)
        stored, rows = store.read(name, latest.schema), store.row_count(name)
        rows = stored.count() if rows is None else rows
        if not n:
            return {"keys_inserted": 0, "keys_updated": 0, "rows_after": rows}
        if buckets is None or rows + n > 4 * BUCKET_ROWS * len(buckets):
            buckets = [None] * max(LEAST_BUCKETS, (rows + n) // BUCKET_ROWS)
            untouched = 0
        else:
            stored = stored_rows(store, name, latest.schema, latest, keys)
            untouched = rows - stored.count()
        bucket = bucket_number(keys, buckets)
        path, written = store.write_version(
            name, combine(stored, latest, keys).repartition(bucket), load_id,
            metrics={"keys_inserted": F.count_if(F.col("_origin") == "inserted"),
                     "keys_updated": F.count_if(F.col("_origin") == "updated")},
            drop_after=("_origin",), bucket=bucket)
        for number, folder in store.written_buckets(path).items():
            buckets[number] = folder
        total = untouched + written["rows"]
        try:
            store.publish({name: path}, load_id, {name: total}, base={name: base}, buckets={name: buckets})
            return {"keys_inserted": written["keys_inserted"], "keys_updated": written["keys_updated"], "rows_after": total}
        except StaleVersion:
            log.info("%s changed during the merge; merging again from its new version", name)


def merge_table(store: TableStore, spec: TableSpec, batch: DataFrame, load_id: str,
                name: str | None = None) -> dict:
    """Upsert a batch into a stored table by primary key and publish the result.

    Returns ``rows_received``, ``keys_inserted``, ``keys_updated`` and
    ``rows_after``; the last three are counted on the rows as they are written.
    """
    name = name or spec.name
    store.mark(load_id, name, "started")
    try:
        scratch = Scratch(store.spark, "merge")
        latest = scratch.save(dedupe_by_key(batch, spec), "latest")
        result = {"rows_received": batch.count(), **replace_rows(store, name, latest, [spec.primary_key], load_id)}
        scratch.drop("latest")
    except Exception as exc:
        store.mark(load_id, name, "failed", repr(exc))
        raise
    store.mark(load_id, name, "complete")
    return result


def resume_merge(store: TableStore, spec: TableSpec, batch: DataFrame, load_id: str | None = None) -> dict:
    """Run a merge, first closing out any earlier load of the table that never finished.

    An unfinished load never published its version (publication is the last
    step), so the stored table is still the pre-merge table or already the
    merged one; merging the same batch again gives one clean completed merge
    in both cases.
    """
    for stale in store.unfinished_loads(spec.name):
        log.warning("load %s of %s did not finish; recording it as abandoned", stale, spec.name)
        store.mark(stale, spec.name, "abandoned", "superseded by a restarted load")
    return merge_table(store, spec, batch, load_id or new_load_id())


def full_refresh_table(store: TableStore, spec: TableSpec, source: DataFrame, load_id: str) -> dict:
    """Replace a stored table with the source rows as they are (repeats kept)."""
    store.mark(load_id, spec.name, "started")
    try:
        observed = store.write_table(spec.name, source.select(*spec.columns), load_id)
    except Exception as exc:
        store.mark(load_id, spec.name, "failed", repr(exc))
        raise
    store.mark(load_id, spec.name, "complete")
    return {"raw_rows": observed["rows"]}


def cursor_mark(target: DataFrame, cursor: str) -> str | None:
    """The stored high-water mark of the cursor column, as text (None if empty)."""
    return target.agg(F.max(cursor).cast("string").alias("m")).first()["m"]


def incremental_load(store: TableStore, spec: TableSpec, offered: DataFrame, load_id: str) -> dict:
    """Take offered rows at or after the stored cursor mark (or with no cursor) and merge them.

    The mark is read before extracting.  With an empty table every row is taken.
    """
    target = store.read(spec.name, spec.schema)
    mark = cursor_mark(target, spec.cursor)
    cur = F.col(spec.cursor)
    if mark is None:
        take = F.lit(True)
    else:
        mark_value = F.lit(mark).cast(target.schema[spec.cursor].dataType)
        take = cur.isNull() | (cur >= mark_value)
    counts = offered.agg(F.count_if(take).alias("taken"), F.count_if(~take).alias("skipped")).first()
    log.info("%s: cursor mark %s; %d rows taken, %d skipped", spec.name, mark,
             counts["taken"], counts["skipped"])
    result = merge_table(store, spec, offered.where(take), load_id)
    return {"mark": mark, "rows_taken": counts["taken"], "rows_skipped": counts["skipped"], **result}


# --- extraction ---------------------------------------------------------------------


def extract_tables(spark: SparkSession, source_dir: str,
                   names: Iterable[str] | None = None) -> tuple[dict[str, DataFrame], list[str]]:
    """Open the named source tables (all six when ``names`` is empty or None).

    Names are matched exactly and repeated names open once.  Unknown names and
    tables that cannot be opened are skipped with a message; the skipped names
    are returned alongside the opened tables.
    """
    wanted = list(dict.fromkeys(names or SOURCE_TABLES))
    opened: dict[str, DataFrame] = {}
    skipped: list[str] = []
    for name in wanted:
        if name not in SOURCE_TABLES:
            log.warning("skipping %r: not a source table", name)
            skipped.append(name)
            continue
        try:
            df = read_table(spark, source_dir, name)
            df.limit(1).count()  # open the files now: a broken table is skipped, not fatal later
            opened[name] = df
        except Exception as exc:  # an unreadable table must not stop the others
            log.warning("skipping %r: cannot open it (%s)", name, exc)
            skipped.append(name)
    return opened, skipped


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name",
               count_col: str = "rows") -> DataFrame:
    """One row per table with its row count, as a single job."""
    if not tables:
        return SparkSession.getActiveSession().createDataFrame([], f"{name_col} string, {count_col} bigint")
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(
        F.lit(name).alias(name_col), F.col(count_col)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_filter(df: DataFrame, predicate: str | Column | None) -> DataFrame:
    """Apply a source predicate; Catalyst pushes it into the scan."""
    if predicate is None:
        return df
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def default_order(spec: TableSpec) -> list[Column]:
    """Extraction order when none is given: the cursor ascending, then the key."""
    return [F.col(spec.cursor).asc_nulls_last(), F.col(spec.primary_key).asc_nulls_last()]


def extract_with_options(df: DataFrame, spec: TableSpec, predicate: str | Column | None = None,
                         order: list[Column] | None = None, limit: int | None = None) -> DataFrame:
    """One table's extract with an optional source predicate, ordering and row cap.

    Options are off by default (the whole table is read).  With a limit the rows
    are the first ``limit`` by ``order`` (default :func:`default_order`) and carry
    their ``position``; without one, an explicit ``order`` sorts the extract.
    """
    out = apply_filter(df, predicate)
    if limit is not None:
        return top_k(out, order or default_order(spec), limit)
    if order is not None:
        return out.orderBy(*order)
    return out


@dataclass(frozen=True)
class ExtractOptions:
    """What one table's extract keeps, in which order, and how many rows of it.

    ``order`` lists columns, each perhaps followed by ``desc``; NULLs come last.
    """

    predicate: str | Column | None = None
    order: Sequence[str] = ()
    limit: int | None = None


def total_order(spec: TableSpec, order: Sequence[str] = (), backwards: bool = False) -> list[Column]:
    """Sort columns that order whole rows: ``order`` (or the cursor), then the key, then the other columns."""
    given = dict((*o.split(), "asc")[:2] for o in order or [spec.cursor])
    columns = given | {c: "asc" for c in (spec.primary_key, *spec.non_key_columns) if c not in given}
    if backwards:
        return [F.col(c).desc_nulls_first() if way == "asc" else F.col(c).asc_nulls_first() for c, way in columns.items()]
    return [F.col(c).asc_nulls_last() if way == "asc" else F.col(c).desc_nulls_last() for c, way in columns.items()]


def extract_all(store: TableStore, tables: Mapping[str, DataFrame], options: Mapping[str, ExtractOptions],
                load_id: str) -> list[tuple[str, int, int | None, int | None]]:
    """Store every table's extract in its order; returns name, rows, first and last key.

    Options for a name that is not extracted are reported and have no effect.
    The rows are sorted by ranges that follow each other from task to task, and
    each task writes a file, so no task gathers a table, only what a limit
    leaves.  The order of the files is the order of the extract.  All extracts
    are published in one step.
    """
    for name in options.keys() - tables.keys():
        log.warning("options for %r have no effect: it is not extracted", name)
    paths, out = {}, []
    for name, df in tables.items():
        spec, chosen = SOURCE_TABLES[name], options.get(name, ExtractOptions())
        rows = apply_filter(df, chosen.predicate).select(*spec.columns).orderBy(*total_order(spec, chosen.order))
        if chosen.limit is not None:
            rows = rows.limit(chosen.limit)
        paths[f"extract_{name}"], written = store.write_version(f"extract_{name}", rows, load_id)
        stored = store.spark.read.schema(spec.schema).parquet(paths[f"extract_{name}"])
        ends = [stored.orderBy(*total_order(spec, chosen.order, backwards)).select(spec.primary_key).first()
                for backwards in (False, True)]
        out.append((name, written["rows"], *[e and e[0] for e in ends]))
    store.publish(paths, load_id, {f"extract_{name}": rows for name, rows, *_ in out})
    return out


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most k rows per task, so only k rows ever meet in one place.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, key: str, rows: int = 3) -> DataFrame:
    """The rows with the smallest keys, with a one-line JSON rendering of each."""
    ranked = top_k(df, [F.col(key).asc_nulls_last()], rows)
    return ranked.select("position", F.col(key).cast("bigint").alias("key_value"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row_text"))


# --- exports ------------------------------------------------------------------------


def export_tables(tables: Mapping[str, DataFrame], output_dir: str, file_format: str,
                  load_id: str | None = None) -> list[dict]:
    """Write each table under ``<output_dir>/<table>/<load_id>/``, one shared load id.

    Earlier load folders are left in place.  Row counts are observed while
    writing, so each table is read once.
    """
    load_id = load_id or new_load_id()
    out = []
    for name, df in tables.items():
        obs = Observation(f"export_{name}_{load_id}")
        path = f"{output_dir.rstrip('/')}/{name}/{load_id}"
        write_export(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, file_format)
        out.append({"table_name": name, "file_format": file_format,
                    "rows_written": obs.get["rows"], "path": path, "load_id": load_id})
    return out
