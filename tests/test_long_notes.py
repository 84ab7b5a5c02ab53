"""Test that long notes get IDs in full-text order without collecting the text to the driver."""

import subprocess
import sys
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, right, substring

from chartloom.operators.numbering import sort_into_partitions
from chartloom.operators.text_order import with_sort_key

# spark.driver.maxResultSize is fixed at Spark startup, so this load runs in a subprocess.
RESULT_LIMIT_LOAD_SCRIPT = """
import sys
from chartloom.cdm.jobs import cdm_note
from chartloom.runtime.session import local_session

source, target, *settings = sys.argv[1:]
settings = {"spark.driver.maxResultSize": "64m", **dict(pair.split("=") for pair in settings)}
cdm_note(local_session(4, "3g", settings), source, target)
"""


def load_notes(source: str, target: str, scratch_dir: Path, *settings: str) -> None:
    command = [
        sys.executable,
        "-c",
        RESULT_LIMIT_LOAD_SCRIPT,
        source,
        target,
        *settings,
    ]
    command += [
        f"spark.checkpoint.dir={scratch_dir}",
        f"spark.sql.warehouse.dir={scratch_dir}/catalog",
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)


def test_assigns_ids_when_notes_exceed_driver_max_result_size(
    source_of, warehouse, tmp_path
):
    # Synthetic notes: 20 KB each (100 MB in total), identical except for their suffix.
    rng = Random(0)
    notes = [(f"P{rng.randrange(50):02}", f"{rng.random():.6f}") for _ in range(5_000)]
    source = source_of(
        patients=[{"pt": pt} for pt, _ in notes],
        clinical_notes=[
            {"pt": pt, "body": "no change " * 2_000 + suffix} for pt, suffix in notes
        ],
    )
    load_notes(source, warehouse.root, tmp_path, "spark.sql.shuffle.partitions=200")

    rows = (
        warehouse.read("note").select("note_id", right("note_text", lit(8))).collect()
    )
    assert sorted(map(tuple, rows)) == [
        (n, suffix) for n, (_, suffix) in enumerate(sorted(notes), 1)
    ]


def test_templated_notes_for_one_patient_day_get_ids_in_text_order(
    source_of, warehouse, tmp_path
):
    # Synthetic notes: a shared 680-character template followed by a unique finding.
    template = "Routine follow-up visit, findings:" * 20
    findings = [str(number) for number in Random(1).sample(range(10**9), 200_000)]
    source = source_of(
        patients=[{}], clinical_notes=[{"body": template + f} for f in findings]
    )
    shuffle_settings = (
        "spark.sql.shuffle.partitions=32",
        "spark.sql.adaptive.enabled=false",
    )
    load_notes(source, warehouse.root, tmp_path, *shuffle_settings)

    stored_df = warehouse.read("note")
    suffixes_df = stored_df.select(
        "note_id", substring("note_text", len(template) + 1, 9).alias("end")
    )
    actual = suffixes_df.toArrow().sort_by("note_id").to_pydict()
    assert actual == {"note_id": list(range(1, 200_001)), "end": sorted(findings)}


def build_sorted_chunks(df: DataFrame) -> DataFrame:
    return sort_into_partitions(
        with_sort_key(df, ["day"], "text", "key"), ["day", "key"], "text"
    )


def get_max_chunk_size(chunks_df: DataFrame) -> int:
    sizes_df = chunks_df.withColumn("file", input_file_name()).groupBy("file").count()
    return sizes_df.agg(F.max("count")).first()[0]


def test_sampling_detects_shared_template_prefix(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    text_expr = (
        "concat(repeat('Routine follow-up visit, findings:', 20), hash(id)) AS text"
    )
    assert (
        get_max_chunk_size(
            build_sorted_chunks(spark.range(200_000).selectExpr("1 AS day", text_expr))
        )
        < 12_500
    )


# SQL expressions that generate synthetic text for 4,000 rows from the row ID.
TEXT_DISTRIBUTIONS = {
    "copies among others": "concat(repeat('x', 100), if(id % 2 = 0, '5', string(id)))",
    "template in a template": "concat(repeat('환', 50), id % 2, repeat('😀', 50), hash(id))",
    "copied forward": "repeat('é', int(id))",
    "nulls and empty texts": "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN concat(chr(0), id) END",
}


@pytest.mark.parametrize("shape", TEXT_DISTRIBUTIONS)
def test_sort_key_ties_spread_across_partitions_in_order(
    spark, as_if_skewed, monkeypatch, shape
):
    monkeypatch.setattr("chartloom.operators.hot_keys.HOT_KEY_ROWS", 400)
    day_expr = "if(id < 3900, 7, id % 9) AS day"
    chunks_df = build_sorted_chunks(
        spark.range(0, 4_000, 1, 16).selectExpr(
            day_expr, f"{TEXT_DISTRIBUTIONS[shape]} AS text"
        )
    )

    rows = chunks_df.orderBy("_position").select("day", "text").collect()
    assert len(rows) == 4_000
    assert rows == sorted(
        rows, key=lambda row: (row.day, row.text is not None, row.text or "")
    )
    assert get_max_chunk_size(chunks_df) < 1_000
