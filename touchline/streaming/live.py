"""Streaming jobs that incrementally update tables as Parquet files arrive.

Each job processes the new files in ``source_dir``, ``batch_files`` per micro-batch, stops once
all available files are processed, and returns its output table. Offsets and state are stored in
``<output_dir>/checkpoint`` and the table in ``<output_dir>/table``, so the next run resumes
from there, even after a crash.

Rows arrive out of order, and duplicates and corrections can be months late, so no job sets a
watermark and state is never evicted. Unbounded state would outgrow the heap, so stateful jobs
store it on disk in RocksDB.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from touchline.functions.football import (
    DRAW,
    GOAL_MARKETS,
    LEAGUE_SEASON_KEY,
    LOSS,
    MEETINGS_SHOWN,
    PAIRING_KEY,
    RECENT_GAMES,
    TEAM_SEASON_KEY,
    WIN,
    has_result,
    market_outcomes,
    points_for,
    standing_reports,
)
from touchline.functions.skew import (
    MAX_BROADCAST_KEYS,
    materialise_distinct_keys,
    highest_first,
    number_rows,
)
from touchline.operators.leagues import aggregate_league_metrics
from touchline.sources.folders import (
    checkpoint_and_clean_shuffle,
    list_complete_versions,
    get_current_version_path,
    ensure_checkpoint_dir,
    find_paths,
    get_folder_size_bytes,
    get_next_version_path,
    session_settings,
)
from touchline.sources.lookups import get_or_create_lookup
from touchline.sources.schemas import (
    GAME_STATISTICS_SCHEMA,
    REPORTS_SCHEMA,
    TEAM_GAMES_SCHEMA,
)
from touchline.sources.tables import Source, read_table

MAX_FILES_PER_TRIGGER = 1000
DELTAS_PER_SNAPSHOT = 16
TABLE_PARTITIONS = 64
PERIOD_WEEKS = 4

# Number of hash buckets for the keys in track_latest_records. Must not change for an existing checkpoint.
STATE_BUCKETS = 2048

# Target number of input rows per join task, small enough to sort in memory.
INPUT_ROWS_PER_TASK = 400_000

# Number of consecutive games in a season that go to the same task, so their repeated names compress well.
GAMES_PER_RANGE = 512

# Preserve partitioning across a checkpoint, and avoid a shuffle when joining on a superset of the partition key.
COLOCATED_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

# A streaming query copies the session config when it starts.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class UpsertTable:
    """A keyed, merge-on-read Parquet table that supports upserts without a full rewrite.

    Each batch adds a delta version containing only the changed rows, which also serves as a change
    feed for downstream consumers. Reads return the row from the latest batch for each key, so
    replaying a batch after a crash is idempotent.

    Rows are partitioned by a hash of the key column ``split_by``. A lookup reads only the partitions
    containing its keys, so a batch of this season's games doesn't scan earlier seasons. Each partition
    is compacted independently once it has enough deltas. Deltas that are small relative to the last
    snapshot are only merged with each other, so small batches never rewrite a large table.

    Consumers can omit ``schema``: ``UpsertTable(spark, folder, key).read()`` infers it from the files.
    """

    spark: SparkSession
    folder: str
    key: list[str]
    schema: StructType | None = None
    split_by: str | None = None

    def __post_init__(self) -> None:
        if self.schema is None:
            first_version = list_complete_versions(self.spark, self.folder)[0]
            self.schema = self.spark.read.parquet(first_version).schema

    def upsert(
        self, changes: DataFrame, batch_id: int, gather: bool = True
    ) -> DataFrame:
        """Insert or replace rows, at most one per key, and return the written rows.

        If ``gather`` is false, the shuffle is skipped and each task writes one file per table partition it has rows for.
        """
        if get_current_version_path(self.spark, self.folder) is None:
            self.spark.createDataFrame([], self.schema).limit(0).write.parquet(
                f"{get_next_version_path(self.spark, self.folder)}-schema"
            )
        output_columns = [
            *self.schema.names,
            F.lit(batch_id).cast("long").alias("batch_id"),
            self._part(),
        ]
        version = f"{get_next_version_path(self.spark, self.folder)}-changes"
        self._write(changes.select(*output_columns), version, gather)

        folders_to_compact = defaultdict(list)
        for base, *deltas in self._folders().values():
            if len(deltas) >= DELTAS_PER_SNAPSHOT:
                delta_bytes = sum(
                    get_folder_size_bytes(self.spark, folder) for folder in deltas
                )
                needs_snapshot = 2 * delta_bytes >= get_folder_size_bytes(
                    self.spark, base
                )
                folders_to_compact["snapshot" if needs_snapshot else "merged"] += (
                    [base, *deltas] if needs_snapshot else deltas
                )
        for compaction_type, folders in folders_to_compact.items():
            compacted = self._latest(self._scan(folders)).select(*output_columns)
            self._write(
                compacted,
                f"{get_next_version_path(self.spark, self.folder)}-{compaction_type}",
            )
        return self._scan(find_paths(self.spark, f"{version}/part=*")).drop("batch_id")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``, which must include ``split_by``."""
        partition_folders = self._folders()
        if only is None or not partition_folders:
            return self._latest(
                self._scan(
                    [folder for paths in partition_folders.values() for folder in paths]
                )
            )
        keys = materialise_distinct_keys(only, only.columns)
        folders = [
            folder
            for (partition,) in keys.select(self._part()).distinct().collect()
            for folder in partition_folders[partition]
        ]
        return self._latest(self._scan(folders).join(keys, only.columns, "left_semi"))

    def read_parts(self, keys: DataFrame) -> DataFrame:
        """Read the partitions that ``keys`` map to, including superseded rows, without shuffling the table."""
        partition_folders = self._folders()
        partitions = keys.select(self._part()).distinct().collect()
        return self._scan(
            [
                folder
                for (partition,) in partitions
                for folder in partition_folders[partition]
            ]
        ).drop("batch_id")

    def _write(self, df: DataFrame, version: str, gather: bool = True) -> None:
        # Stateful streams run without AQE, so rebalancing a single-partition table would send all rows to one task.
        output_df = df.hint("rebalance", "part") if gather and self.split_by else df
        output_df.write.parquet(version, partitionBy="part")

    def _part(self) -> Column:
        partition = (
            F.pmod(F.hash(self.split_by), F.lit(TABLE_PARTITIONS))
            if self.split_by
            else F.lit(0)
        )
        return partition.alias("part")

    def _folders(self) -> dict[int, list[str]]:
        """Return each partition's committed folders from its last snapshot onwards, excluding compacted deltas."""
        complete_versions = set(list_complete_versions(self.spark, self.folder))
        partition_folders = defaultdict(list)
        for folder in find_paths(self.spark, f"{self.folder}/v*/part=*"):
            version, _, partition = folder.rpartition("/part=")
            if version in complete_versions:
                n_retained = {"snapshot": 0, "merged": 1}.get(
                    version.rpartition("-")[2]
                )
                partition_folders[int(partition)] = [
                    *partition_folders[int(partition)][:n_retained],
                    folder,
                ]
        return partition_folders

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.key]
        latest = df.groupBy(*self.key).agg(
            *[F.max_by(name, "batch_id").alias(name) for name in value_columns]
        )
        return latest.select(*self.schema.names)


def deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    A stateful operator shuffles every input row, so a heavily duplicated row would otherwise
    cause skew in one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a stream, assuming that rows with the same ``key`` are exact duplicates."""
    return deduplicate_arrow_batches(df).dropDuplicates(key)


def _select_top_entries_per_batch(entries: DataFrame, count: int) -> DataFrame:
    """Reduce each Arrow batch to one row per ``key`` with its top ``count`` distinct entries, newline-delimited.

    The other entries can't be among the key's latest, so they are dropped before the shuffle and state update.
    """

    def select_top_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by("key", use_threads=False)
                .aggregate([("entry", "list")])
            )
            top_entries = [
                "\n".join(sorted(set(key_entries))[-count:])
                for key_entries in grouped["entry_list"].to_numpy()
            ]
            yield from pa.table(
                {
                    "key": grouped["key"],
                    "entries": pa.array(top_entries, batch["entry"].type),
                }
            ).to_batches()

    return entries.mapInArrow(select_top_entries, "key string, entries string")


def track_latest_records(
    df: DataFrame,
    key: list[str],
    order: list[Column],
    count: int,
    with_before: bool = True,
) -> DataFrame:
    """Track the top ``count`` distinct rows per key, ranked by the integer columns in ``order``.

    Whenever a key's top rows change, emit the key with those rows in descending order as the array ``latest``
    and, if ``with_before`` is true, the previous rows as ``before``. Spark takes about a millisecond to pass a group
    and its state to Python, far longer than processing a key's few rows. Keys are therefore hashed into
    ``STATE_BUCKETS`` state groups, and a batch accesses only the buckets containing its keys.
    """
    output_columns = ["latest", "before"] if with_before else ["latest"]

    def update_state(
        _: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        def to_json_array(entries: list[str]) -> str:
            return f"[{','.join([entry[entry.index('{') :] for entry in entries])}]"

        latest = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        previous = {}
        for batch in batches:
            for key_json, new_entries in zip(
                batch["key"].tolist(), batch["entries"].tolist()
            ):
                current = latest.get(key_json, [])
                merged = sorted({*current, *new_entries.split("\n")}, reverse=True)[
                    :count
                ]
                if merged != current:
                    previous.setdefault(key_json, current)
                    latest[key_json] = merged
        if previous:
            state.update((zlib.compress(json.dumps(latest).encode(), 1),))
            versions = zip(output_columns, (latest, previous))
            changes = {
                column: [to_json_array(version[key_json]) for key_json in previous]
                for column, version in versions
            }
            yield pd.DataFrame({"key": list(previous), **changes}, dtype=object)

    # Serialise each row as one string: a lexicographically sortable hex prefix followed by its values as JSON.
    value_schema = df.drop(*key).schema
    sort_prefixes = [
        F.lpad(F.hex(column.cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
        for column in order
    ]
    entries = df.select(
        F.to_json(F.struct(*key)),
        F.concat(*sort_prefixes, F.to_json(F.struct(*value_schema.names))),
    )
    output_types = {"key": df.select(*key).schema} | dict.fromkeys(
        output_columns, ArrayType(value_schema)
    )
    serialised_schema = ", ".join(f"{name} string" for name in output_types)
    return (
        _select_top_entries_per_batch(entries.toDF("key", "entry"), count)
        .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(STATE_BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state,
            serialised_schema,
            "latest binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            *[
                F.from_json(name, data_type).alias(name)
                for name, data_type in output_types.items()
            ]
        )
        .select("key.*", *output_columns)
    )


def _sum_over_latest(metric_fn: Callable[[Column], Column]) -> Column:
    """Sum ``metric_fn`` over the rows in ``latest``. True counts as 1 and null as 0."""
    values = F.array_compact(F.transform("latest", metric_fn).cast("array<long>"))
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, value: total + value
    )


def _upsert_stream(
    changes: DataFrame, output_dir: str, key: list[str], split_by: str | None = None
) -> DataFrame:
    """Upsert all available rows of a change stream into the job's output table and return the table."""
    table = UpsertTable(
        changes.sparkSession, f"{output_dir}/table", key, changes.schema, split_by
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE, and Spark ignores the rebalance hint without it.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            table.upsert(batch, batch_id)

    with session_settings(changes.sparkSession, ROCKSDB_STATE_STORE_CONF):
        query = (
            changes.writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return table.read()


def stream_dataset_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Deduplicate incoming team_games rows and append each to the output table exactly once."""
    team_games = (
        spark.readStream.schema(TEAM_GAMES_SCHEMA)
        .option("maxFilesPerTrigger", batch_files)
        .parquet(source_dir)
    )

    new_rows = deduplicate_stream(
        team_games.replace(float("nan"), None, ["form"]),
        [*TEAM_SEASON_KEY, "match_day"],
    )
    with session_settings(spark, ROCKSDB_STATE_STORE_CONF):
        query = (
            new_rows.writeStream.format("parquet")
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(availableNow=True)
            .start(f"{output_dir}/table")
        )
    query.awaitTermination()
    return spark.read.schema(TEAM_GAMES_SCHEMA).parquet(f"{output_dir}/table")


def stream_results_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Upsert the latest report for each game, ignoring older reports that arrive late."""
    reports = (
        spark.readStream.schema(REPORTS_SCHEMA)
        .option("maxFilesPerTrigger", batch_files)
        .parquet(source_dir)
    )

    latest_reports = standing_reports(reports).drop("verdict")
    return _upsert_stream(latest_reports, output_dir, ["game_id"])


def stream_league_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Maintain outcome shares and goals per game for each league-season, counting each game once."""
    games = (
        spark.readStream.schema(GAME_STATISTICS_SCHEMA)
        .option("maxFilesPerTrigger", batch_files)
        .parquet(source_dir)
    )

    new_games = deduplicate_stream(
        games.select("game_id", *LEAGUE_SEASON_KEY, "fthg", "ftag"), ["game_id"]
    )
    metrics = aggregate_league_metrics(new_games).drop(
        "home_goals_per_game", "away_goals_per_game"
    )
    return _upsert_stream(metrics, output_dir, LEAGUE_SEASON_KEY)


def stream_weekly_goal_shares(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Maintain each league's goal-market rates over four-week sliding windows starting every Monday.

    Windows are computed from dates, not timestamps, so they don't depend on the session time zone.
    A late-arriving game updates the four windows that contain it.
    """
    games = (
        spark.readStream.schema(GAME_STATISTICS_SCHEMA)
        .option("maxFilesPerTrigger", batch_files)
        .parquet(source_dir)
    )

    results = games.where(has_result()).select(
        "game_id", "league", "game_date", "fthg", "ftag"
    )
    week_start = F.trunc("game_date", "week")
    period_starts = F.array(
        *[F.date_sub(week_start, 7 * weeks) for weeks in range(PERIOD_WEEKS)]
    )
    market_hits = market_outcomes("fthg", "ftag")
    shares = (
        deduplicate_stream(results, ["game_id"])
        .withColumn("period_start", F.explode(period_starts))
        .groupBy("league", "period_start")
        .agg(
            F.count("*").alias("games"),
            (F.sum("fthg") + F.sum("ftag")).alias("goals"),
            *[
                (100 * F.count_if(market_hits[market]) / F.count("*")).alias(market)
                for market in GOAL_MARKETS
            ],
        )
    )
    return _upsert_stream(shares, output_dir, ["league", "period_start"])


def stream_recent_form(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Maintain each team's record over its last four match days.

    Those games are stored as the team's state, so a late-arriving row can only evict an older one.
    """
    team_games = (
        spark.readStream.schema(TEAM_GAMES_SCHEMA)
        .option("maxFilesPerTrigger", batch_files)
        .parquet(source_dir)
    )

    games = team_games.select(*TEAM_SEASON_KEY, "match_day", "res", "gs", "gc")
    result_letters = F.transform(
        "latest.res",
        lambda code: F.when(code == WIN, "W")
        .when(code == DRAW, "D")
        .when(code == LOSS, "L")
        .otherwise("?"),
    )
    records = track_latest_records(
        games, TEAM_SEASON_KEY, [F.col("match_day")], RECENT_GAMES, with_before=False
    ).select(
        *TEAM_SEASON_KEY,
        F.col("latest")[0]["match_day"].alias("last_match_day"),
        F.size("latest").cast("long").alias("games"),
        _sum_over_latest(lambda game: game["res"] == WIN).alias("wins"),
        _sum_over_latest(lambda game: game["res"] == DRAW).alias("draws"),
        _sum_over_latest(lambda game: game["res"] == LOSS).alias("losses"),
        _sum_over_latest(lambda game: game["gs"]).alias("scored"),
        _sum_over_latest(lambda game: game["gc"]).alias("conceded"),
        F.array_join(result_letters, "").alias("run_text"),
    )
    return _upsert_stream(records, output_dir, TEAM_SEASON_KEY, split_by="season")


def stream_head_to_head(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Maintain each team pair's record over its last six meetings; ``team_a`` sorts first by code point.

    Those meetings are stored as the pair's state, so a batch reads neither earlier games nor the output table.
    """
    games = (
        spark.readStream.schema(GAME_STATISTICS_SCHEMA)
        .option("maxFilesPerTrigger", batch_files)
        .parquet(source_dir)
    )
    pair_key = ["league", "team_a", "team_b"]

    a_is_home = F.col("home_team") < F.col("away_team")
    meetings = games.where(has_result()).select(
        "league",
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        "game_date",
        "game_id",
        F.when(a_is_home, F.col("fthg")).otherwise(F.col("ftag")).alias("a_goals"),
        F.when(a_is_home, F.col("ftag")).otherwise(F.col("fthg")).alias("b_goals"),
    )
    recency_order = [F.unix_date("game_date"), F.col("game_id")]
    records = track_latest_records(
        meetings, pair_key, recency_order, MEETINGS_SHOWN, with_before=False
    ).select(
        *pair_key,
        F.size("latest").cast("long").alias("meetings"),
        _sum_over_latest(lambda game: game["a_goals"] > game["b_goals"]).alias(
            "a_wins"
        ),
        _sum_over_latest(lambda game: game["a_goals"] == game["b_goals"]).alias(
            "draws"
        ),
        _sum_over_latest(lambda game: game["a_goals"] < game["b_goals"]).alias(
            "b_wins"
        ),
        _sum_over_latest(lambda game: game["a_goals"]).alias("a_goals"),
        _sum_over_latest(lambda game: game["b_goals"]).alias("b_goals"),
        F.col("latest")[0]["game_id"].alias("last_game_id"),
        F.col("latest")[0]["game_date"].alias("last_date"),
    )
    return _upsert_stream(records, output_dir, pair_key)


def stream_game_details(
    spark: SparkSession,
    games_dir: str,
    team_games_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Append each game's full record once its game row and both team rows have arrived.

    Either stream can lag by any amount, so every row must be retained for future matches. A
    stream-stream join would store each row several times in its state. Instead, rows are buffered in
    the upsert table ``<output_dir>/arrivals``, and each batch joins those with matching game numbers. A
    record is emitted by the batch that delivers the last of its three rows. The output table is the
    union of one version per batch.

    A batch and its buffered rows are shuffled once, by game number range. Deduplication, the home and
    away joins and, for a large batch, the write of its new rows all run without another shuffle.
    """
    games = (
        spark.readStream.schema(GAME_STATISTICS_SCHEMA)
        .option("maxFilesPerTrigger", batch_files)
        .parquet(games_dir)
    )
    team_games = (
        spark.readStream.schema(TEAM_GAMES_SCHEMA)
        .option("maxFilesPerTrigger", batch_files)
        .parquet(team_games_dir)
    )
    table_dir = f"{output_dir}/table"
    game_key = [*LEAGUE_SEASON_KEY, "game_number"]
    team_columns = ["team", "match_day", "pts", "st", "c"]
    schema = StructType.fromDDL(
        "game_id long, home_match_day long, away_match_day long, game_date date, fthg int, ftag int, "
        "home_pts long, away_pts long, home_st int, away_st int, home_c int, away_c int"
    )

    incoming = games.select(
        "game_id", *game_key, "game_date", "home_team", "away_team", "fthg", "ftag"
    ).unionByName(team_games.select(*game_key, *team_columns), allowMissingColumns=True)
    buffer_schema = StructType([*incoming.schema, StructField("arrived", LongType())])
    buffer_key = [*game_key, "game_id", "team", "match_day"]
    buffer_table = UpsertTable(
        spark, f"{output_dir}/arrivals", buffer_key, buffer_schema, split_by="season"
    )
    game_range_hash = F.hash(
        *LEAGUE_SEASON_KEY, F.floor(F.col("game_number") / GAMES_PER_RANGE)
    )
    ensure_checkpoint_dir(spark)

    def append_records(batch: DataFrame, batch_id: int) -> None:
        if (get_current_version_path(spark, table_dir) or "").endswith(
            f"-batch{batch_id}"
        ):
            return
        # With too many keys to broadcast, filtering the buffered rows by key would add a shuffle.
        n_rows = batch.count()
        can_broadcast = n_rows <= MAX_BROADCAST_KEYS
        buffered = (
            buffer_table.read(only=batch.select(*game_key))
            if can_broadcast
            else buffer_table.read_parts(batch)
        )
        n_buffered = 0 if can_broadcast else buffered.count()
        n_cores = spark.sparkContext.defaultParallelism
        n_writers, n_tasks = (
            max(n_cores, size // INPUT_ROWS_PER_TASK)
            for size in (n_rows, n_rows + n_buffered)
        )
        with session_settings(spark, COLOCATED_JOIN_CONF):
            deduplicated = checkpoint_and_clean_shuffle(
                buffered.unionByName(
                    deduplicate_arrow_batches(batch).withColumn(
                        "arrived", F.lit(batch_id)
                    )
                )
                .withColumn("stretch", game_range_hash)
                .repartition(n_tasks, "stretch")
                .groupBy("stretch", *batch.columns)
                .agg(F.min("arrived").alias("arrived"))
            )
        buffer_table.upsert(
            deduplicated.where(F.col("arrived") == batch_id).coalesce(n_writers),
            batch_id,
            gather=can_broadcast,
        )

        records = deduplicated.where(F.col("game_id").isNotNull()).drop(*team_columns)
        team_rows = deduplicated.where(F.col("game_id").isNull()).select(
            "stretch", *game_key, *team_columns, "arrived"
        )
        for side in ("home", "away"):
            side_rows = team_rows.withColumnsRenamed(
                {name: f"{side}_{name}" for name in [*team_columns, "arrived"]}
            )
            records = records.join(
                side_rows.hint("merge"),
                ["stretch", "game_number", f"{side}_team", *LEAGUE_SEASON_KEY],
            )
        completed = records.where(
            F.greatest("arrived", "home_arrived", "away_arrived") == batch_id
        )
        with session_settings(spark, COLOCATED_JOIN_CONF):
            completed.select(*schema.names).write.parquet(
                f"{get_next_version_path(spark, table_dir)}-batch{batch_id}"
            )

    query = (
        incoming.writeStream.foreachBatch(append_records)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(*list_complete_versions(spark, table_dir))


def stream_standings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Maintain league standings from the raw feed, retracting corrected and annulled results.

    The state holds each game's latest report and every team named in any of its reports.
    A change upserts the game's entry for each of those teams in ``<output_dir>/ledger``, with null
    goals for teams it no longer counts for. The affected league-seasons are then re-aggregated
    and re-ranked from the ledger. A team with no games left remains stored with a game count of 0.
    """
    reports = (
        spark.readStream.schema(REPORTS_SCHEMA)
        .option("maxFilesPerTrigger", batch_files)
        .parquet(source_dir)
    )

    home = F.struct(*LEAGUE_SEASON_KEY, F.col("home_team").alias("team"))
    away = F.struct(*LEAGUE_SEASON_KEY, F.col("away_team").alias("team"))
    is_valid_game = F.col("played") & F.col("game_date").isNotNull() & has_result()
    result = F.when(
        is_valid_game, F.struct(home.alias("home"), away.alias("away"), "fthg", "ftag")
    )
    is_home = F.col("named") == F.col("result.home")
    is_away = F.col("named") == F.col("result.away")
    ledger_entries = (
        reports.groupBy("game_id")
        .agg(
            F.max_by(result, "report_id").alias("result"),
            F.array_union(
                F.collect_set(result["home"]), F.collect_set(result["away"])
            ).alias("ever_named"),
        )
        .withColumn("named", F.explode("ever_named"))
        .select(
            "named.*",
            "game_id",
            F.when(is_home, F.col("result.fthg"))
            .when(is_away, F.col("result.ftag"))
            .alias("scored"),
            F.when(is_home, F.col("result.ftag"))
            .when(is_away, F.col("result.fthg"))
            .alias("conceded"),
        )
    )

    scored = F.col("scored")
    conceded = F.col("conceded")
    aggregations = {
        "games": F.count(scored),
        "wins": F.count_if(scored > conceded),
        "draws": F.count_if(scored == conceded),
        "losses": F.count_if(scored < conceded),
        "scored": F.sum(scored),
        "conceded": F.sum(conceded),
        "points": F.sum(points_for(scored, conceded)),
    }
    # A team whose games were all retracted has null points, so it ranks last.
    order = [*map(highest_first, ["points", scored - conceded, scored]), "team"]
    metric_fields = [
        StructField(name, LongType()) for name in ["ranking", *aggregations]
    ]
    ledger = UpsertTable(
        spark,
        f"{output_dir}/ledger",
        [*TEAM_SEASON_KEY, "game_id"],
        ledger_entries.schema,
        split_by="season",
    )
    table_schema = StructType(
        [*ledger_entries.select(*TEAM_SEASON_KEY).schema, *metric_fields]
    )
    table = UpsertTable(
        spark, f"{output_dir}/table", TEAM_SEASON_KEY, table_schema, split_by="season"
    )

    def update_tables(batch: DataFrame, batch_id: int) -> None:
        upserted = ledger.upsert(batch, batch_id)
        team_totals = (
            ledger.read(only=upserted.select(*LEAGUE_SEASON_KEY))
            .groupBy(*TEAM_SEASON_KEY)
            .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        )
        table.upsert(
            number_rows(team_totals, LEAGUE_SEASON_KEY, order, "ranking"), batch_id
        )

    with session_settings(spark, ROCKSDB_STATE_STORE_CONF):
        query = (
            ledger_entries.writeStream.outputMode("update")
            .foreachBatch(update_tables)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return table.read().where(F.col("games") > 0)


def stream_forecast_scores(
    spark: SparkSession,
    source_dir: str,
    data: Source,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Maintain each league's mean Brier score for the forecasts in ``data`` as results arrive.

    Already published games are excluded. The state holds each game's latest report. When that
    changes, the previous report's score is subtracted from the league totals and the new one is added, so
    no batch reads earlier results. Scores are summed as decimals so that retractions are exact.

    Forecasts and published games are snapshotted on the first run as lookup tables in ``output_dir``.
    A batch therefore reads only the buckets for its games, and a retraction matches the original score even
    if ``data`` has since been updated. To score newer forecasts, use a new ``output_dir``.
    """
    updates = (
        spark.readStream.schema(REPORTS_SCHEMA)
        .option("maxFilesPerTrigger", batch_files)
        .parquet(source_dir)
    )
    games = read_table(spark, data, "game_statistics")
    probabilities = read_table(spark, data, "poisson_probabilities")

    is_valid_game = F.col("played") & F.col("game_date").isNotNull() & has_result()
    result = F.when(is_valid_game, F.struct(*PAIRING_KEY, "fthg", "ftag"))
    reports = updates.select("game_id", "report_id", result.alias("result"))
    results_by_sign = F.create_map(
        F.lit(1), F.get("latest.result", 0), F.lit(-1), F.get("before.result", 0)
    )
    results = (
        track_latest_records(reports, ["game_id"], [F.col("report_id")], 1)
        .select("game_id", F.explode(results_by_sign).alias("sign", "result"))
        .where(F.col("result").isNotNull())
        .select("game_id", "sign", "result.*")
    )

    outcomes = ["win", "draw", "loose"]
    market_hits = market_outcomes("fthg", "ftag")
    signed_brier = F.col("sign") * sum(
        (F.col(outcome) / 100 - market_hits[outcome].cast("int")) ** 2
        for outcome in outcomes
    )
    metric_deltas = {
        "new_results": F.col("sign"),
        "scored_results": F.nvl2(signed_brier, "sign", F.lit(0)),
        "brier_sum": F.zeroifnull(signed_brier).cast("decimal(38, 24)"),
    }
    schema = StructType.fromDDL(
        "league string, new_results long, scored_results long, mean_brier double, "
        "brier_sum decimal(38, 24), last_batch long"
    )
    table = UpsertTable(spark, f"{output_dir}/table", ["league"], schema)

    first_forecasts = (
        probabilities.groupBy(*PAIRING_KEY)
        .agg(*[F.min_by(outcome, "forecast_id").alias(outcome) for outcome in outcomes])
        .where(
            F.col("win").between(0, 100)
            & F.col("draw").between(0, 100)
            & F.col("loose").between(0, 100)
        )
    )
    forecast_lookup = get_or_create_lookup(
        first_forecasts, PAIRING_KEY, f"{output_dir}/forecasts"
    )
    published_lookup = get_or_create_lookup(
        games.select("game_id").distinct(), ["game_id"], f"{output_dir}/published"
    )

    def update_scores(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        # Skip leagues this batch has already updated, so replaying it after a crash is idempotent.
        league_totals = (
            batch.join(published_lookup.matching(batch), "game_id", "left_anti")
            .join(forecast_lookup.matching(batch), PAIRING_KEY, "left")
            .select(
                "league", *[delta.alias(name) for name, delta in metric_deltas.items()]
            )
            .unionByName(
                table.read(only=batch.select("league")), allowMissingColumns=True
            )
            .groupBy("league")
            .agg(
                *[F.sum(name).alias(name) for name in metric_deltas],
                F.max("last_batch").alias("last_batch"),
            )
            .where(~F.col("last_batch").eqNullSafe(batch_id))
            .withColumn(
                "mean_brier",
                F.try_divide(F.col("brier_sum").cast("double"), "scored_results"),
            )
            .withColumn("last_batch", F.lit(batch_id).cast("long"))
        )
        table.upsert(league_totals, batch_id)
        batch.unpersist()

    with session_settings(spark, ROCKSDB_STATE_STORE_CONF):
        query = (
            results.writeStream.outputMode("update")
            .foreachBatch(update_scores)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return table.read().where(F.col("new_results") > 0).drop("brier_sum", "last_batch")
