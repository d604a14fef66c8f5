"""Extract and load semantics on small frames and folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow.errors import ConfigError, StageError
from docflow.operators import schema as declared
from docflow.operators.extract import ZERO_COLUMNS, extract
from docflow.operators.load import load
from docflow.sources.collection import Collection
from docflow.sources.docstore import DocumentStore

# Parcels handed to a courier, made up for the tests.
ROWS = [
    ("ring twice; côté cour", True, 3, "2031-02-28", "0.750", 9007199254740993, -3.5, "07:05:00"),
    ("", False, 12, "2029-11-05", "18.040", 77, 0.125, "19:40:30"),
]
SCHEMA_TEXT = """[
 {"id": "p1", "name": "fragile", "type": "boolean", "nullable": true, "metadata": {"private": false, "shelf": 4, "labels": ["glass"]}},
 {"id": "p2", "name": "dueOn", "type": "date", "nullable": true, "metadata": {"private": true, "shelf": 9}},
 {"id": "p2", "name": "weight", "type": "decimal", "precision": 38, "scale": 18, "metadata": {"private": true}},
 {"id": "p5", "name": "sender", "type": "string", "metadata": {"private": true}}
]"""


@pytest.fixture()
def known(spark):
    columns = "note string, fragile boolean, pieces int, dueOn string, weight string, tracking bigint, chill double, pickup string"
    df = spark.createDataFrame(ROWS, columns)
    return df.withColumn("dueOn", F.to_date("dueOn")).withColumn("weight", F.col("weight").cast("decimal(38,18)"))


def collection(workdir, name="things", fmt="parquet"):
    # Made-up credentials in the URI, to check they never reach statistics.
    return Collection(os.path.join(workdir, "store"), "db", name, fmt, {"password": "made-up-secret"})


def test_missing_collection_without_schema_fails_and_publishes_nothing(spark, workdir):
    with pytest.raises(StageError) as err:
        extract(spark, collection(workdir, "none", "json"), view="missing_view")
    assert ZERO_COLUMNS in str(err.value)
    assert err.value.stats["records"] == 0
    assert not spark.catalog.tableExists("missing_view")


def test_empty_folder_and_empty_files_take_the_empty_path(spark, workdir):
    target = collection(workdir, "empty", "json")
    os.makedirs(target.path)
    with pytest.raises(StageError):
        extract(spark, target, view="empty_dir_view")
    open(os.path.join(target.path, "part-0.json"), "w").close()
    with pytest.raises(StageError):
        extract(spark, target, view="empty_file_view")


def test_missing_collection_with_schema_gives_typed_empty_frame(spark, workdir):
    defs = declared.parse_schema_text(SCHEMA_TEXT)
    result = extract(spark, collection(workdir, "none", "json"), view="typed_empty", schema=defs, partition_by=["fragile"])
    assert result.stats["records"] == 0
    assert result.df.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in result.df.schema.fields] == [
        ("fragile", "boolean"), ("dueOn", "date"), ("weight", "decimal(38,18)"), ("sender", "string"),
    ]
    assert result.df.schema["fragile"].metadata["labels"] == ["glass"]
    assert spark.catalog.tableExists("typed_empty")


def test_metadata_is_matched_by_name_and_changes_nothing(spark, known):
    defs = declared.parse_schema_text(SCHEMA_TEXT)
    annotated = declared.annotate(known, defs)
    assert annotated.schema["dueOn"].metadata == {"private": True, "shelf": 9}
    assert annotated.schema["pieces"].metadata == {}
    assert [f.dataType for f in annotated.schema.fields] == [f.dataType for f in known.schema.fields]
    assert sorted(annotated.collect()) == sorted(known.collect())


def test_unusable_schema_file_fails_naming_the_uri(spark, known):
    def fetch(_spark, uri):
        return '[{"id": "x1", "name": "a", "type": "string", "nullable": true,\n  {"name": "b"'

    with pytest.raises(StageError) as err:
        extract(spark, known, view="never_published", schema_uri="s3a://made-up/broken.json", fetch_schema=fetch)
    assert "s3a://made-up/broken.json" in str(err.value)
    assert not spark.catalog.tableExists("never_published")


def test_a_schema_view_wins_and_the_file_is_not_read(spark, known):
    spark.createDataFrame(
        [("s", 0, "fragile", "boolean", True, '{"private": true}')],
        "schema_name string, position int, name string, type string, nullable boolean, metadata string",
    ).createOrReplaceTempView("declared_cols")

    def fetch(_spark, uri):
        raise AssertionError("the schema file must not be read")

    result = extract(spark, known, view="view_wins", schema_view="declared_cols", schema_uri="s3a://x/y.json", fetch_schema=fetch)
    assert result.df.schema["fragile"].metadata == {"private": True}


def test_immutable_views_refuse_a_taken_name(spark, known):
    extract(spark, known, view="taken_view", replace_view=False)
    with pytest.raises(StageError):
        extract(spark, known, view="taken_view", replace_view=False)
    extract(spark, known.limit(1), view="taken_view", replace_view=True)
    assert spark.table("taken_view").count() == 1


def test_bad_partition_counts_fail_before_any_io(spark, workdir, known):
    target = collection(workdir)
    for n in (0, -4):
        with pytest.raises(ConfigError):
            load(spark, known, target, num_partitions=n)
        with pytest.raises(StageError):
            extract(spark, known, view="v_bad_count", num_partitions=n)
    assert not os.path.exists(target.path)


def test_save_modes_on_new_and_existing_targets(spark, workdir, known):
    target = collection(workdir)
    assert load(spark, known, target, mode="ErrorIfExists").stats["recordsWritten"] == 2
    with pytest.raises(StageError):
        load(spark, known, target, mode="ErrorIfExists")
    assert load(spark, known, target, mode="Ignore").stats["recordsWritten"] == 0
    assert load(spark, known, target, mode="Append").stats["recordsWritten"] == 2
    assert target.load(spark).count() == 4
    assert load(spark, known.limit(1), target).stats["saveMode"] == "overwrite"
    assert target.load(spark).count() == 1
    fresh = collection(workdir, "fresh")
    assert load(spark, known, fresh, mode="Ignore").stats["recordsWritten"] == 2


def test_an_existing_empty_folder_counts_as_existing(spark, workdir, known):
    target = collection(workdir, "hollow")
    os.makedirs(target.path)
    with pytest.raises(StageError):
        load(spark, known, target, mode="ErrorIfExists")
    assert load(spark, known, target, mode="Ignore").stats["recordsWritten"] == 0


def test_unknown_save_modes_fail_before_writing(spark, workdir, known):
    target = collection(workdir)
    for mode in ("overwrite", "Upsert", ""):
        with pytest.raises(ConfigError):
            load(spark, known, target, mode=mode)
    assert not os.path.exists(target.path)


def test_statistics_hold_no_secrets(spark, workdir, known):
    known.createOrReplaceTempView("known_view")
    stats = load(spark, "known_view", collection(workdir), partition_by=["fragile"]).stats
    assert stats["inputView"] == "known_view" and stats["partitionBy"] == ["fragile"]
    assert "made-up-secret" not in repr(stats) and "made-up-secret" not in repr(collection(workdir))


def test_missing_input_view_fails_with_statistics(spark, workdir):
    with pytest.raises(StageError) as err:
        load(spark, "no_such_view_anywhere", collection(workdir))
    assert err.value.stats["inputView"] == "no_such_view_anywhere"
    assert not os.path.exists(collection(workdir).path)


def test_load_returns_its_unrepartitioned_input(spark, workdir, known):
    spread = known.repartition(1)
    result = load(spark, spread, collection(workdir), num_partitions=3)
    assert result.df.rdd.getNumPartitions() == 1


def test_keys_without_count_make_folders_and_with_count_do_not(spark, workdir, known):
    by_key = collection(workdir, "by_key")
    load(spark, known, by_key, partition_by=["fragile"])
    assert sorted(d for d in os.listdir(by_key.path) if not d.startswith("_") and not d.startswith(".")) == [
        "fragile=false", "fragile=true",
    ]
    counted = collection(workdir, "counted")
    load(spark, known, counted, partition_by=["fragile"], num_partitions=3)
    assert not any(d.startswith("fragile=") for d in os.listdir(counted.path))
    assert "fragile" in counted.load(spark).columns


def test_self_overwrite_is_refused_or_detached(spark, workdir, known):
    target = collection(workdir, "self")
    load(spark, known, target)
    back = extract(spark, target, view="self_back").df
    with pytest.raises(StageError):
        load(spark, back, target)
    assert target.load(spark).count() == 2
    cached = extract(spark, target, view="self_cached", persist=True).df
    load(spark, cached, target)
    assert target.load(spark).count() == 2
    detached = extract(spark, target, view="self_detach").df
    load(spark, detached, target, on_self_overwrite="detach")
    assert target.load(spark).count() == 2


def test_streaming_input_is_refused_before_writing(spark, workdir, sf0001):
    from docflow.streaming.guard import stream_table

    stream = stream_table(spark, os.path.join(sf0001, "doc_store.parquet"))
    target = collection(workdir, "stream")
    with pytest.raises(StageError) as err:
        load(spark, stream, target)
    assert "streaming" in str(err.value)
    assert not os.path.exists(target.path)
    with pytest.raises(StageError):
        extract(spark, target, view="stream_view", streaming=True)


def test_json_round_trip_keeps_nulls_and_microseconds(spark, workdir):
    df = spark.createDataFrame(
        [(1, None, "2026-01-01 00:00:00.123456")], "id bigint, nothing string, ts string"
    ).withColumn("ts", F.to_timestamp("ts"))
    target = collection(workdir, "json_rt", "json")
    load(spark, df, target)
    back = extract(spark, target, view="json_rt").df
    assert "nothing" in back.columns
    assert back.first()["ts"].endswith(".123456Z")


def test_store_collection_reads_only_objects(spark):
    # Made-up dump rows: valid, malformed and non-object bodies.
    dump = spark.createDataFrame(
        [
            ("1", "d", "c", '{"_id": {"$oid": "ab"}, "n": 1, "when": {"$date": "2026-01-01T00:00:00.5Z"}}'),
            ("2", "d", "c", '{"_id": "x", "n": 2.5, "extra": [1, 2]}'),
            ("3", "d", "c", '{"_id": "y"'),
            ("4", "d", "c", "[1]"),
            ("5", "d", "other", '{"z": true}'),
        ],
        "doc_id string, database string, collection string, body string",
    )
    store = DocumentStore(dump)
    df = store.collection("d", "c").read(spark)
    assert df.columns == ["_id", "extra", "n", "when"]
    assert dict((f.name, f.dataType) for f in df.schema.fields)["when"] == T.TimestampType()
    rows = sorted(df.collect(), key=lambda r: r["_id"])
    assert [r["_id"] for r in rows] == ["ab", "x"]
    assert rows[0]["n"] == 1.0 and rows[1]["extra"] == [1, 2]
    assert sorted(r["reason"] for r in store.quarantine().collect()) == ["not_object", "unparseable"]


def test_overwrite_of_a_path_with_a_space_is_refused(spark, known, workdir):
    target = collection(workdir, "two words")
    load(spark, known, target)
    with pytest.raises(StageError):
        load(spark, target.load(spark), target)
    assert target.load(spark).count() == len(ROWS)


def test_overwrite_by_a_frame_made_from_a_cached_one_keeps_its_rows(spark, known, workdir):
    target = collection(workdir, "cached")
    load(spark, known, target)
    held = target.load(spark).cache()
    load(spark, held.where("pieces > 3"), target)
    held.unpersist()
    assert target.load(spark).count() == 1


def test_keyed_extract_reports_its_count_without_a_job(spark, known):
    assert extract(spark, known, view="eight", num_partitions=8, partition_by=["pieces"]).stats["numPartitions"] == 8


def test_missing_store_collection_fails_with_carried_columns_too(spark):
    store = DocumentStore(spark.createDataFrame([("1", "d", "c", "{}")], "doc_id string, database string, collection string, body string"))
    source = store.collection("d", "none")
    source.carry = ("doc_id",)
    with pytest.raises(StageError):
        extract(spark, source, view="none_view")
