"""Load, import, export and compact the datasets in a Parquet file store.

A store accumulates files from many deliveries. Some are corrupt and their schemas vary, so every
file is first validated and recorded in a manifest (see ``touchline.sources.manifest``). Valid
files are then read in one scan per schema and conformed to the declared schema.
"""

import logging
import re
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from touchline.functions.copies import distinct_in_order, merge_hot_copies
from touchline.functions.football import CURRENT_SEASON, LEAGUE_SEASON_KEY, PAIRING_KEY
from touchline.functions.skew import salted_join
from touchline.sources.folders import (
    get_batched_listing_conf,
    copy_file,
    count_paths,
    get_current_version_path,
    ensure_checkpoint_dir,
    find_paths,
    mark_complete,
    get_next_version_path,
    commit_staged_path,
    new_scratch_path,
    session_settings,
    map_concurrently,
)
from touchline.sources.manifest import (
    NON_VECTORIZED_READER_CONF,
    find_files,
    group_files_by_schema,
    update_manifest,
)
from touchline.sources.schemas import DATASET_SCHEMAS, DatasetError
from touchline.sources.tables import LoadedDataset, Source, validate_source, read_table

logger = logging.getLogger(__name__)

# Legacy column names. Names that differ only in case or underscores, like homeTeam, need no entry.
LEGACY_COLUMN_MAPPING = {
    "id": "game_number",
    "date": "game_date",
    "hn": "home_team",
    "an": "away_team",
    ">2.5": "over_2_5",
    ">3.5": "over_3_5",
}

# Column names used by the single-league dashboard. Unlisted columns are uppercased.
DASHBOARD_COLUMN_MAPPING = {
    **{
        name: name
        for name in (
            "game_id",
            "forecast_id",
            "season",
            "team",
            "played",
            "win",
            "loose",
            "draw",
        )
    },
    "game_number": "gameNumber",
    "match_day": "matchDay",
    "game_date": "date",
    "home_team": "homeTeam",
    "away_team": "awayTeam",
    "avg_goal_shh": "avgGoalSHH",
    "avg_goal_chh": "avgGoalCHH",
    "avg_goal_saa": "avgGoalSAA",
    "avg_goal_caa": "avgGoalCAA",
    "ht_att_strength": "hTAttStrength",
    "ht_def_strength": "hTDefStrength",
    "at_att_strength": "aTAttStrength",
    "at_def_strength": "aTDefStrength",
    "both_score": "bothScore",
    "over_2_5": ">2.5",
    "over_3_5": ">3.5",
}

# The season partition directory, and Spark's placeholder for an empty partition value.
SEASON_PARTITION_PATTERN = "/season=([^/]*)/"
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Allowed casts as (source types, target type) pairs.
ALLOWED_CASTS = [
    (NumericType, NumericType),
    (IntegralType, StringType),
    ((StringType, TimestampType, TimestampNTZType), DateType),
]

# Sort order of compacted files, which enables data skipping on league and team.
SORT_ORDERS = {
    "team_games": ["season", "league", "team", "match_day"],
    "game_statistics": ["season", "league", "game_number", "game_id"],
    "fixtures": ["season", "league", "game_date", "game_id"],
    "poisson_probabilities": ["league", "forecast_id"],
}


def load_datasets(
    spark: SparkSession,
    root: str,
    skip_unreadable: bool = True,
    manifest_dir: str | None = None,
    hidden_too: bool = True,
) -> dict[str, LoadedDataset]:
    """Load the four dashboard datasets from the store at ``root``. The result can be passed to any job as ``data``.

    A dataset consists of all ".parquet" files whose path relative to the root starts with its name.
    Duplicate rows are kept. Unreadable files are logged and skipped, or fail the load if
    ``skip_unreadable`` is false. A dataset with no readable files or a missing column always fails.
    If ``root`` contains releases written by ``publish_datasets``, the current one is loaded.

    Set ``manifest_dir`` for a store that is loaded repeatedly, so that files are validated
    incrementally. For ``hidden_too``, see ``find_files``.
    """
    root = get_current_version_path(spark, root) or root
    datasets = _load_datasets_concurrently(
        spark,
        {name: f"{root}/{name}*" for name in DATASET_SCHEMAS},
        manifest_dir,
        hidden_too=hidden_too,
    )
    for name, dataset in datasets.items():
        if dataset.skipped_files and not skip_unreadable:
            raise DatasetError(f"{name}: {len(dataset.skipped_files)} unreadable files")
        if dataset.absent_columns:
            raise DatasetError(
                f"{name}: no file has {', '.join(dataset.absent_columns)}"
            )
    return datasets


def _load_datasets_concurrently(
    spark: SparkSession,
    patterns: dict[str, str],
    manifest_dir: str | None,
    **options: bool,
) -> dict[str, LoadedDataset]:
    """Load datasets concurrently. The threads share the session, so its config is set once for all of them."""
    ensure_checkpoint_dir(spark)

    def load_dataset(name: str) -> LoadedDataset:
        return load_files(spark, patterns[name], name, manifest_dir, **options)

    with session_settings(
        spark, NON_VECTORIZED_READER_CONF | get_batched_listing_conf(spark)
    ):
        return dict(zip(patterns, map_concurrently(spark, load_dataset, patterns)))


def build_dataset_inventory(
    spark: SparkSession, root: str, manifest_dir: str | None = None
) -> DataFrame:
    """Load a store and count total and distinct rows per dataset and league, and skipped files per dataset."""
    counts = [
        dataset.rows.groupBy(*DATASET_SCHEMAS[name].names)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.lit(name).alias("dataset"), "league")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .withColumn("skipped_files", F.lit(len(dataset.skipped_files)).cast("long"))
        for name, dataset in load_datasets(
            spark, root, manifest_dir=manifest_dir
        ).items()
    ]
    return reduce(DataFrame.unionByName, counts)


def load_mixed_schemas(
    spark: SparkSession,
    folder: str,
    dataset: str = "game_statistics",
    manifest_dir: str | None = None,
) -> DataFrame:
    """Read a directory of files with differing column names, column sets and types into one DataFrame.

    Declared columns come first, followed by any extra columns. Columns missing from a file
    are null for its rows, and NaN is replaced with null.
    """
    return load_files(spark, folder, dataset, manifest_dir).rows.replace(
        float("nan"), None
    )


def import_league_folders(
    spark: SparkSession,
    root: str,
    output_dir: str | None = None,
    current_season: str = CURRENT_SEASON,
    manifest_dir: str | None = None,
) -> DataFrame:
    """Convert a store in the single-league dashboard layout (one directory per league) to a data directory.

    Input paths are ``<root>/<league>/<dataset>...`` or ``<root>/league=<league>/dataset=<dataset>/...``.
    Files may use legacy column names, and the league is parsed from the path. Existing ids and
    seasons are preserved, and missing ones are backfilled:

    - Each distinct game gets an unused id from a matching fixture, or a new id above all existing ones.
    - A played fixture inherits the id and season of its game. If its teams played several games
      that day, it is expanded to one fixture per game.
    - Any other distinct fixture gets a new id and the season whose date range is nearest to its date.
      If the date is null or later than the league's last game, it gets ``current_season``.
    - Forecast ids increase in file and row order, so a pairing's first row stays first.

    Writes the datasets as a new release in ``output_dir`` and returns row counts per dataset and
    league, read back from the output.
    """
    release_dir = get_next_version_path(
        spark, output_dir or new_scratch_path(spark, "import_league_folders")
    )
    ensure_checkpoint_dir(spark)

    # Decode twice: the file path is a URI, and the league is also escaped in the directory name.
    qualified_root = min(find_paths(spark, root), default=root)
    root_depth = len(re.split("/+", qualified_root.rstrip("/")))
    folder = _percent_decode(F.split("file_path", "/+")[root_depth])
    league = F.when(folder == "%", "").otherwise(
        _percent_decode(F.regexp_replace(folder, "^league=", ""))
    )

    datasets, patterns = {}, {
        name: f"{root}/*/{{{name},dataset={name}}}*" for name in DATASET_SCHEMAS
    }
    for name, loaded in _load_datasets_concurrently(
        spark, patterns, manifest_dir, with_position=True
    ).items():
        optional_columns = [
            "league",
            "game_id",
            "forecast_id",
            *(["season"] if name == "fixtures" else []),
        ]
        missing_columns = [
            column for column in loaded.absent_columns if column not in optional_columns
        ]
        if missing_columns:
            raise DatasetError(f"{name}: no file has {', '.join(missing_columns)}")
        datasets[name] = loaded.rows

    def with_league(df: DataFrame) -> DataFrame:
        # Parse the path once per file, and replace it on each row with a number that preserves path order.
        files = df.select("file_path").distinct().orderBy("file_path")
        files = files.withColumns(
            {"league": league, "file_number": F.monotonically_increasing_id()}
        ).checkpoint()
        return (
            df.drop("league", "file_number")
            .join(F.broadcast(files), "file_path")
            .drop("file_path")
        )

    datasets = dict(
        zip(datasets, map_concurrently(spark, with_league, datasets.values()))
    )

    games, fixtures = (
        datasets[name].select(*DATASET_SCHEMAS[name].names)
        for name in ("game_statistics", "fixtures")
    )
    datasets["game_statistics"], datasets["fixtures"] = _fill_missing_game_ids(
        games, fixtures, current_season
    )
    forecasts = datasets["poisson_probabilities"]
    new_id = (
        forecasts.agg(F.zeroifnull(F.max("forecast_id"))).first()[0]
        + 1
        + F.monotonically_increasing_id()
    )
    forecasts = forecasts.orderBy("file_number", "row_index")
    forecasts = forecasts.withColumn("forecast_id", F.coalesce("forecast_id", new_id))
    datasets["poisson_probabilities"] = forecasts.checkpoint()

    row_counts = []
    for name, schema in DATASET_SCHEMAS.items():
        datasets[name].select(*schema.names).write.parquet(
            f"{release_dir}/{name}.parquet"
        )
        written_df = spark.read.schema(schema).parquet(f"{release_dir}/{name}.parquet")
        row_counts.append(
            written_df.groupBy(F.lit(name).alias("dataset"), "league").agg(
                F.count("*").alias("row_count")
            )
        )
    mark_complete(spark, release_dir)
    return reduce(DataFrame.unionByName, row_counts)


def _fill_missing_game_ids(
    games: DataFrame, fixtures: DataFrame, current_season: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate games and fixtures, then backfill missing game ids and fixture seasons."""
    # Generated ids depend on partitioning, so they are checkpointed before use.
    # Games use every second id, reserving the others for fixtures with no matching game.
    max_id = (
        games.select("game_id")
        .union(fixtures.select("game_id"))
        .agg(F.zeroifnull(F.max("game_id")))
        .first()[0]
    )
    new_id = max_id + 1 + 2 * F.monotonically_increasing_id()
    join_keys = [*PAIRING_KEY, "game_date", "played"]
    has_id = F.col("game_id").isNotNull()
    games = games.distinct().withColumn("played", F.lit(True))
    fixtures = fixtures.distinct()

    # A game without an id inherits its fixture's id, unless another game already uses it.
    match_window = Window.partitionBy(*join_keys).orderBy("game_id", "season")
    unused_fixture_ids = (
        fixtures.where(has_id)
        .join(games.where(has_id), "game_id", "left_anti")
        .select(
            *join_keys,
            F.row_number().over(match_window).alias("turn"),
            F.col("game_id").alias("fixture_id"),
        )
    )
    games = (
        games.withColumn("turn", F.row_number().over(match_window))
        .join(unused_fixture_ids, [*join_keys, "turn"], "left")
        .withColumn("game_id", F.coalesce("game_id", "fixture_id", new_id))
        .checkpoint()
    )

    unmatched_games = games.join(fixtures.where(has_id), "game_id", "left_anti")
    backfilled_fixtures = (
        fixtures.where(~has_id)
        .groupBy(
            *join_keys,
            F.when(~F.col("played").eqNullSafe(True), F.col("season")).alias(
                "unplayed_season"
            ),
        )
        .agg(F.max("season").alias("stored_season"))
        .join(
            unmatched_games.select(*join_keys, "game_id", "season"), join_keys, "left"
        )
        .withColumns(
            {
                "game_id": F.coalesce("game_id", new_id + 1),
                "season": F.coalesce("stored_season", "season"),
            }
        )
        .select(*fixtures.columns)
    )
    fixtures = fixtures.where(has_id).union(backfilled_fixtures).checkpoint()

    season_ranges = (
        games.groupBy(*LEAGUE_SEASON_KEY)
        .agg(F.min("game_date").alias("first"), F.max("game_date").alias("last"))
        .dropna()
        .groupBy("league")
        .agg(
            F.collect_list(F.struct("season", "first", "last")).alias("spans"),
            F.max("last").alias("last_date"),
        )
    )

    def distance_to_season(season_range: Column) -> Column:
        days = F.greatest(
            F.datediff(season_range["first"], "game_date"),
            F.datediff("game_date", season_range["last"]),
        )
        return F.struct(days.alias("days"), season_range["season"].alias("season"))

    nearest_season = F.when(
        F.col("game_date") <= F.col("last_date"),
        F.array_min(F.transform("spans", distance_to_season))["season"],
    )
    fixtures = salted_join(fixtures, season_ranges, ["league"], "game_id", "left")
    return games, fixtures.withColumn(
        "season", F.coalesce("season", nearest_season, F.lit(current_season))
    )


def export_league_folders(
    spark: SparkSession, data: Source, root: str | None = None
) -> DataFrame:
    """Export the datasets to ``<root>/<league>/<dataset>``, the layout read by a single-league dashboard.

    Columns are renamed for the dashboard. It relies on row order, so across files in name order,
    fixtures are sorted by date (nulls last), teams and id, and forecasts by id. An empty dataset gets
    a schema-only file. Characters in league names that are unsafe in paths are percent-encoded.

    All files are first written to a hidden staging directory. Each previously exported dataset
    directory is then moved to ``<root>/_replaced``, to be expired by the storage retention policy,
    and the new one is moved into place with a single rename.

    Returns each directory's row count and sorted column names, read back from the output, with
    ``first_id`` identifying the first unplayed fixture or first forecast the dashboard will read.
    """
    validate_source(spark, data, list(DATASET_SCHEMAS))
    root, run_id = (
        root or new_scratch_path(spark, "export_league_folders"),
        uuid.uuid4().hex,
    )
    datasets = {name: read_table(spark, data, name) for name in DATASET_SCHEMAS}
    sort_overrides = {
        "fixtures": [
            F.asc_nulls_last("game_date"),
            "home_team",
            "away_team",
            "game_id",
        ],
        "poisson_probabilities": ["forecast_id"],
    }

    # Collect one small row per league to the driver to build the directory names.
    leagues = reduce(
        DataFrame.union, [df.select("league") for df in datasets.values()]
    ).distinct()
    leagues = leagues.withColumn("key", F.md5("league")).toPandas()
    leagues["folder"] = [
        re.sub(r"[%/:\x00-\x1f]|^[._]|^$", _percent_encode, league)
        for league in leagues["league"]
    ]

    def stage_dataset(name: str) -> None:
        df = datasets[name]
        staging_dir = f"{root}/_draft-{run_id}/{name}"
        columns = df.drop("league").columns
        output_columns = [
            F.col(column).alias(DASHBOARD_COLUMN_MAPPING.get(column, column.upper()))
            for column in columns
        ]
        sorted_df = df.withColumn("key", F.md5("league")).orderBy(
            "key", *sort_overrides.get(name, SORT_ORDERS[name])
        )
        sorted_df.select("key", *output_columns).write.parquet(
            staging_dir, partitionBy="key"
        )
        df.select(*output_columns).limit(0).write.parquet(f"{staging_dir}/empty")
        (empty_file,) = find_paths(spark, f"{staging_dir}/empty/*.parquet")
        missing_keys = set(leagues["key"]) - {
            key for (key,) in df.select(F.md5("league")).distinct().collect()
        }
        map_concurrently(
            spark,
            lambda key: copy_file(
                spark, empty_file, f"{staging_dir}/key={key}/part-00000.parquet"
            ),
            missing_keys,
        )

    map_concurrently(spark, stage_dataset, DATASET_SCHEMAS)

    summaries = []
    league_folders = spark.createDataFrame(
        leagues[["league", "folder"]], "league string, folder string"
    )
    displayed_ids = {
        "fixtures": F.when(~F.col("played"), F.col("game_id")),
        "poisson_probabilities": F.col("forecast_id"),
    }
    key_by_folder = dict(zip(leagues["folder"], leagues["key"]))
    for name in DATASET_SCHEMAS:
        existing_folders = {
            path.split("/")[-2] for path in find_paths(spark, f"{root}/[^_]*/{name}")
        }

        def replace_folder(folder: str) -> None:
            if folder in existing_folders:
                commit_staged_path(
                    spark,
                    f"{root}/{folder}/{name}",
                    f"{root}/_replaced/{run_id}/{folder}/{name}",
                )
            if folder in key_by_folder:
                commit_staged_path(
                    spark,
                    f"{root}/_draft-{run_id}/{name}/key={key_by_folder[folder]}",
                    f"{root}/{folder}/{name}",
                )

        map_concurrently(spark, replace_folder, existing_folders | key_by_folder.keys())
        with session_settings(spark, get_batched_listing_conf(spark)):
            written_df = spark.read.parquet(
                f"{root}/[^_]*/{name}"
                if key_by_folder
                else f"{root}/_draft-{run_id}/{name}/empty"
            )
        displayed_id = displayed_ids.get(name, F.lit(None).cast("long"))
        # Aggregate by file first, so that paths are parsed once per file instead of once per row.
        first_in_file = F.min_by(
            displayed_id, F.when(displayed_id.isNotNull(), F.col("row_index"))
        )
        first_in_folder = F.min_by(
            "first_id", F.when(F.col("first_id").isNotNull(), F.col("file_name"))
        )
        # Keep the join key non-nullable, or Spark would push its null check down and evaluate it for every row.
        folder = F.coalesce(
            _percent_decode(F.element_at(F.split("file_path", "/"), -3)), F.lit("")
        )
        counts = (
            written_df.select(
                "*", "_metadata.file_path", "_metadata.file_name", "_metadata.row_index"
            )
            .groupBy("file_path", "file_name")
            .agg(F.count("*").alias("row_count"), first_in_file.alias("first_id"))
            .groupBy(folder.alias("folder"))
            .agg(
                F.sum("row_count").alias("row_count"), first_in_folder.alias("first_id")
            )
        )
        summaries.append(
            league_folders.join(counts, "folder", "left").select(
                "league",
                F.lit(name).alias("dataset"),
                F.zeroifnull("row_count").alias("row_count"),
                F.lit(",".join(sorted(written_df.columns))).alias("header"),
                "first_id",
            )
        )
    return reduce(DataFrame.union, summaries)


def _percent_encode(match: re.Match) -> str:
    """Percent-encode the matched ASCII character. An empty match becomes a single percent sign."""
    return f"%{match[0].encode().hex().upper()}"


def load_files(
    spark: SparkSession,
    pattern: str,
    dataset: str,
    manifest_dir: str | None = None,
    with_position: bool = False,
    hidden_too: bool = True,
) -> LoadedDataset:
    """Load the Parquet files at or below a glob pattern as the named dataset.

    The manifest is stored in ``<manifest_dir>/<dataset>``. Files without a season column derive it
    from their ``season=`` partition directory, in which case season filters prune other partitions.
    ``with_position`` adds each row's ``file_path`` (a URI) and ``row_index``.
    """
    target_schema = DATASET_SCHEMAS[dataset]
    if not count_paths(spark, pattern):
        raise DatasetError(f"{dataset}: nothing at {pattern}")
    tree = find_files(spark, pattern, hidden_too)
    manifest = update_manifest(
        tree, f"{manifest_dir or new_scratch_path(spark, 'manifest')}/{dataset}"
    )

    corrupt_files = manifest.where(F.col("error").isNotNull()).select(
        tree.original(F.col("path")), "error"
    )
    skipped_files = {
        unquote(path): error for path, error in sorted(corrupt_files.collect())
    }
    for path, error in skipped_files.items():
        logger.error("Skipping %s of %s: %s", path, dataset, error)

    file_path = tree.original(F.col("_metadata.file_path"))
    partition_season = _percent_decode(
        _percent_decode(F.regexp_extract(file_path, SEASON_PARTITION_PATTERN, 1))
    )
    partition_season = F.when(
        file_path.rlike(SEASON_PARTITION_PATTERN),
        F.replace(partition_season, F.lit(HIVE_DEFAULT_PARTITION)),
    )
    conformed_dfs = []
    for schema, files in group_files_by_schema(manifest):
        extra_columns = (
            [file_path.alias("file_path"), "_metadata.row_index"]
            if with_position
            else []
        )
        is_season_missing = "season" in target_schema.names and "season" not in map(
            str.lower, schema.names
        )
        if (
            is_season_missing
            and not files.where(
                tree.original(F.col("path")).rlike(SEASON_PARTITION_PATTERN)
            ).isEmpty()
        ):
            extra_columns.append(partition_season.alias("season"))
        df = tree.scan("parquet", files, schema, ignoreCorruptFiles=False)
        conformed_dfs.append(
            conform_to_schema(df.select("*", *extra_columns), dataset, target_schema)
        )
    if not conformed_dfs:
        raise DatasetError(f"{dataset}: no readable Parquet file at {pattern}")

    df = spark.createDataFrame([], target_schema).limit(0)
    for conformed_df in conformed_dfs:
        df = df.unionByName(conformed_df, allowMissingColumns=True)
    missing_columns = [
        name
        for name in target_schema.names
        if not any(name in conformed_df.columns for conformed_df in conformed_dfs)
    ]
    return LoadedDataset(df, skipped_files, missing_columns, manifest)


def _percent_decode(name: Column) -> Column:
    """Percent-decode a name, returning it unchanged if it is not validly encoded."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def conform_to_schema(
    df: DataFrame, dataset: str, target_schema: StructType
) -> DataFrame:
    """Rename and cast columns to match ``target_schema``. Extra columns pass through unchanged."""
    target_fields = {field.name.replace("_", ""): field for field in target_schema}
    columns = []
    for source_field in df.schema:
        column = F.col(f"`{source_field.name}`")
        name = source_field.name.lower()
        target_field = target_fields.get(
            LEGACY_COLUMN_MAPPING.get(name, name).replace("_", ""), source_field
        )
        source_type, target_type = source_field.dataType, target_field.dataType
        is_castable = any(
            isinstance(source_type, from_type) and isinstance(target_type, to_type)
            for from_type, to_type in ALLOWED_CASTS
        )
        if source_type not in (target_type, NullType()) and not is_castable:
            raise DatasetError(
                f"{dataset}: {source_field.name} is {source_type.simpleString()}, expected {target_type.simpleString()}"
            )
        if isinstance(source_type, FractionalType) and isinstance(
            target_type, IntegralType
        ):
            # Writers without nullable integers store them as floats, with NaN for null.
            column = F.nanvl(column, F.lit(None))
            fraction_error = F.raise_error(
                f"{dataset}: {source_field.name} holds a fraction"
            )
            column = F.when(column % 1 != 0, fraction_error).otherwise(column)
        columns.append(column.cast(target_type).alias(target_field.name))
    return df.select(*columns)


def compact_datasets(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    season_folders: bool = False,
) -> DataFrame:
    """Deduplicate the four datasets and rewrite them as sorted files that each contain one season.

    Schemas are unchanged. Filters on ``season`` skip files using Parquet statistics, and file names
    are prefixed with the season, as in ``season-2024-part-...``. With ``season_folders``, the output
    is partitioned by season instead. This avoids file renames and enables partition pruning, but
    readers must use the declared schema to get the season as a string, as all jobs here do.

    Only the first forecast per pairing is kept. The output is a new release in ``output_dir``,
    which any job can use as its data directory; the input and earlier releases are not modified.
    Returns row counts before and after compaction, per dataset and league.
    """
    validate_source(spark, data, list(DATASET_SCHEMAS))
    release_dir = get_next_version_path(
        spark, output_dir or new_scratch_path(spark, "compact_datasets")
    )

    def compact_dataset(name: str) -> DataFrame:
        df = read_table(spark, data, name)
        schema = DATASET_SCHEMAS[name]
        sort_columns = SORT_ORDERS[name]
        dataset_dir = f"{release_dir}/{name}.parquet"
        if name == "poisson_probabilities":
            value_columns = [
                column for column in schema.names if column not in PAIRING_KEY
            ]
            first_forecasts = df.groupBy(*PAIRING_KEY).agg(
                *[
                    F.min_by(column, "forecast_id").alias(column)
                    for column in value_columns
                ]
            )
            first_forecasts.select(*schema.names).orderBy(*sort_columns).write.parquet(
                dataset_dir
            )
        else:
            partitioned_df = merge_hot_copies(df, sort_columns).repartitionByRange(
                *sort_columns
            )
            if season_folders:
                _sort_and_deduplicate(partitioned_df, sort_columns).write.parquet(
                    dataset_dir, partitionBy="season"
                )
            else:
                # Stage the partitioned output and flatten it, or readers would infer an extra partition column.
                staging_dir = f"{release_dir}/_draft-{name}"
                prefixed_df = partitioned_df.withColumn(
                    "prefix", F.concat(F.lit("season-"), F.url_encode("season"))
                )
                _sort_and_deduplicate(
                    prefixed_df, ["prefix", *sort_columns]
                ).write.parquet(staging_dir, partitionBy="prefix")
                df.limit(0).write.parquet(dataset_dir)
                staged_files = find_paths(spark, f"{staging_dir}/prefix=*/*.parquet")
                target_paths = {
                    file: f"{dataset_dir}/{file.rpartition('/prefix=')[2].replace('/', '-')}"
                    for file in staged_files
                }
                map_concurrently(
                    spark,
                    lambda file: commit_staged_path(spark, file, target_paths[file]),
                    staged_files,
                )

        before_df, after_df = (
            table.select(
                F.lit(name).alias("dataset"), "league", F.lit(stage).alias("stage")
            )
            for stage, table in (
                ("before", df),
                ("after", read_table(spark, release_dir, name)),
            )
        )
        return before_df.union(after_df)

    comparison_dfs = map_concurrently(spark, compact_dataset, DATASET_SCHEMAS)
    mark_complete(spark, release_dir)
    return (
        reduce(DataFrame.unionByName, comparison_dfs)
        .groupBy("dataset", "league")
        .agg(
            F.count_if(F.col("stage") == "before").alias("rows_before"),
            F.count_if(F.col("stage") == "after").alias("rows_after"),
        )
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
    )


def _sort_and_deduplicate(df: DataFrame, order: list[str]) -> DataFrame:
    """Sort a DataFrame already range-partitioned by ``order`` and drop duplicates, which sorting makes adjacent."""
    dedup_window = Window.partitionBy(*order).orderBy(*df.drop(*order).columns)
    return distinct_in_order(df, dedup_window).sortWithinPartitions(*order)
