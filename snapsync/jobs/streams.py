"""Streaming jobs. Each processes the available input in bounded micro-batches and then stops.

Tables and checkpoints are stored in `output`. With a `source`, a job reads the files added to that directory since its
last run: Parquet files with the archive's schema under `<source>/<table name>/`, or a landing directory for
`stream_feed_files`. Without one, it backfills from the archive in two runs, the second resuming from the checkpoint.
A store can be used with only one of these two modes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapsync.film import GENRES, PEOPLE, RATINGS, TABLES, TITLES
from snapsync.functions.cells import blank_to_null, concat_cells
from snapsync.sources.archive import Archive, union_tables
from snapsync.sources.store import Store
from snapsync.spec import TableSpec
from snapsync.streaming.arrivals import run_metrics_stream, join_streams
from snapsync.streaming.changes import changes_stream, history_stream
from snapsync.streaming.replay import read_arrival_stream, replay, replay_landing
from snapsync.streaming.tables import normalize_stream, upsert_stream, watch_landing

JOIN_WINDOW_HOURS = 24


def _run_stream(
    store: Store,
    data_dir: str,
    source: str | None,
    tables: Sequence[TableSpec],
    run_query: Callable[..., DataFrame],
) -> DataFrame:
    if source is None:
        return replay(Archive(store.spark, data_dir), tables, store, run_query)
    parallelism = store.spark.sparkContext.defaultParallelism
    return run_query(
        *(
            read_arrival_stream(store.spark, f"{source}/{spec.name}", spec, parallelism)
            for spec in tables
        )
    )


def stream_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Upsert a stream of ratings into a table, keeping the last row to arrive for each key.

    The update condition checks whether a row has changed, not whether it is newer, so a late row from an old
    snapshot overwrites newer data. Use `stream_feed_files` to prevent that.
    """
    store = Store(spark, output)
    upserted = _run_stream(
        store,
        data_dir,
        source,
        [RATINGS],
        lambda ratings: upsert_stream(ratings, store, RATINGS),
    )
    return upserted.select(*RATINGS.columns)


def stream_feed_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Watch a landing directory and merge each file into its table. Late files never overwrite newer data.

    Tables are loaded while a delivery is still in progress. Returns every stored row as a string, with its
    snapshot date.
    """
    store = Store(spark, output)
    if source is None:
        lines = Archive(spark, data_dir).table("feed_lines")
        replay_landing(
            lines,
            store,
            lambda landing_dir, n_files: watch_landing(
                landing_dir, store, TABLES, n_files
            ),
        )
    else:
        watch_landing(source, store, TABLES)

    def serialize_rows(spec: TableSpec) -> DataFrame:
        row_key = concat_cells(spec.key)
        row_text = concat_cells(map(blank_to_null, spec.columns))
        return store.read(spec.name).select(
            row_key.alias("row_key"), row_text.alias("row_text"), "snapshot_date"
        )

    return union_tables(TABLES, serialize_rows)


def stream_normalize_genres(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Extend the genre dimension and the title-genre bridge table from a stream of titles.

    Known genres keep their ids, returned as `known_id`. New genres get higher ids in arrival order. Genres from
    superseded rows are included.
    """
    archive = Archive(spark, data_dir)
    store = Store(spark, output)
    known_genres = archive.table("known_genres")
    title_genres = _run_stream(
        store,
        data_dir,
        source,
        [TITLES],
        lambda titles: normalize_stream(titles, store, GENRES, known_genres),
    )
    known_ids = known_genres.selectExpr("genre_name", "genre_id AS known_id")
    return title_genres.join(known_ids, "genre_name", "left").select(
        "tconst", "genre_name", "known_id", "genre_id"
    )


def stream_scd2_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of ratings from a stream, correcting it for late-arriving rows.

    The final versions depend only on snapshot dates, regardless of arrival order.
    """
    store = Store(spark, output)
    return _run_stream(
        store,
        data_dir,
        source,
        [RATINGS],
        lambda ratings: history_stream(ratings, store, RATINGS),
    )


def stream_changed_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Filter the stream of people to rows that are new or differ from the person's previous row.

    Most rows are unchanged between snapshots, and consumers need only the changes. Each change is emitted once,
    with a per-person sequence number.
    """
    store = Store(spark, output)
    changes = _run_stream(
        store,
        data_dir,
        source,
        [PEOPLE],
        lambda people: changes_stream(people, store, PEOPLE),
    )
    return changes.select(
        "line_id", "nconst", "snapshot_date", "change_class", "change_no"
    )


def stream_load_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Count incoming rows, rows with missing keys and late rows per table and hour.

    A row is late if it arrives a week or more after its snapshot date. Hourly windows never close, so no row is
    dropped.
    """
    store = Store(spark, output)

    def compute_metrics(*streams: DataFrame) -> DataFrame:
        return run_metrics_stream(dict(zip(TABLES, streams, strict=True)), store)

    return _run_stream(store, data_dir, source, TABLES, compute_metrics)


def stream_title_rating_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Join titles to ratings from the same snapshot, using a stream-stream join with a 24-hour window.

    A joined row is available as soon as both sides arrive (`ready_at`), without waiting for the dumps to complete.
    """
    store = Store(spark, output)

    def join_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
        streams = {TITLES: titles, RATINGS: ratings}
        parallelism = spark.sparkContext.defaultParallelism
        return join_streams(
            streams, store, JOIN_WINDOW_HOURS, state_partitions=parallelism
        )

    return _run_stream(
        store, data_dir, source, [TITLES, RATINGS], join_ratings
    ).selectExpr(
        f"{TITLES.name}_line_id AS title_line_id",
        f"{RATINGS.name}_line_id AS rating_line_id",
        "tconst",
        "snapshot_date",
        "primarytitle",
        *RATINGS.payload,
        f"greatest({TITLES.name}_landed_at, {RATINGS.name}_landed_at) AS ready_at",
    )
