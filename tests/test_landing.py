import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.shops import (
    HEADER,
    to_arrow_table,
    timestamp_at,
    to_csv_bytes,
    make_large_csv_with_stray_quote,
    write_shop_tables,
)
from tillbook import schema
from tillbook.jobs import ingest
from tillbook.plans.common import as_report
from tillbook.plans.landing import CSV_LANDING_UPSERT_SQL, csv_file_validation
from tillbook.sources import intake, landing, scratch
from tillbook.streaming import landed_files
from tillbook.streaming.landed_files import LandingUpsert


def make_record(invoice_no, description="MUG", quantity="1"):
    return [
        invoice_no,
        "007",
        description,
        quantity,
        "1/2/2011 9:00",
        "2.5",
        "7.0",
        "Peru",
    ]


def make_file(file_id, name, records, day=0, ending="\n"):
    content = records if isinstance(records, bytes) else to_csv_bytes(records, ending)
    return {
        "file_id": file_id,
        "file_name": name,
        "received_at": timestamp_at(day),
        "content": content,
    }


def write_landing_files(spark, landing_dir, files):
    archive_df = spark.createDataFrame(
        to_arrow_table(files, schema.CSV_FILES_SCHEMA), schema.CSV_FILES_SCHEMA
    )
    intake.deliver_files(archive_df.coalesce(1), str(landing_dir))
    return str(landing_dir)


def test_ingest_quarantines_bad_records_and_files_and_is_idempotent(spark, tmp_path):
    # Synthetic files, intentionally malformed.
    description = 'CAFÉ, 7"\r\nIN\\OUT '
    mixed_records = [
        HEADER,
        make_record("1", description),
        [],
        HEADER,
        make_record("2")[:-1],
        make_record("3", quantity="two"),
    ]
    stray_quote_csv = (
        to_csv_bytes([HEADER])
        + b'4,007,7" TALL,1,,1,7,\n5,007,"OPEN,1,,1,7\n6,,,1,,1,7,'
    )
    landing_dir = write_landing_files(
        spark,
        tmp_path / "landing",
        [
            make_file(1, "mixed", mixed_records, ending="\r\n"),
            make_file(2, "no buyer", [HEADER[:6], make_record("9")[:6]]),
            make_file(3, "empty", b""),
            make_file(4, "binary", bytes(range(256))),
            make_file(5, "stray quote", stray_quote_csv),
        ],
    )
    for _ in range(2):
        lines_df = ingest.ingest_landing(spark, landing_dir, str(tmp_path))
        assert sorted(
            lines_df.select("invoice_no", "stock_code", "description").collect()
        ) == [
            ("1", "007", description),
            ("4", "007", '7" TALL'),
            ("6", None, None),
        ]
    assert spark.read.parquet(str(tmp_path / ingest.LINE_TABLE)).count() == 3
    quarantine_df = spark.read.parquet(str(tmp_path / ingest.QUARANTINE_TABLE))
    assert sorted(quarantine_df.select("file_id", "reason").collect()) == [
        (1, "unreadable"),
        (1, "unreadable"),
        (1, "wrong_width"),
        (2, "missing_columns"),
        (3, "empty"),
        (4, "missing_columns"),
        (5, "wrong_width"),
    ]


def test_unescaped_quote_in_large_file_drops_no_records(spark, tmp_path):
    multiline_records = [HEADER, make_record("1", 'a "b"\n' * 3_000), make_record("2")]
    files = [
        make_file(1, "large", make_large_csv_with_stray_quote(230_000)),
        make_file(2, "note", multiline_records),
    ]
    report_df = ingest.validate_landing(
        spark, write_landing_files(spark, tmp_path, files), str(tmp_path)
    )
    assert sorted(
        report_df.select("file_id", "verdict", "records", "good").collect()
    ) == [
        (1, "accepted", 230_000, 230_000),
        (2, "accepted", 2, 2),
    ]


def test_ingest_folder_reingests_only_modified_files(spark, tmp_path):
    source_dir = tmp_path / "drop"
    landing_dir = str(tmp_path / "landing")
    source_dir.mkdir()
    for name in ("a+b 1.csv", "c.csv"):
        (source_dir / name).write_bytes(to_csv_bytes([HEADER, make_record("1")]))
        os.utime(source_dir / name, (1_000, 1_000))
    intake.ingest_folder(spark, str(source_dir), landing_dir)
    (source_dir / "c.csv").write_bytes(
        to_csv_bytes([HEADER, make_record("1"), make_record("2")])
    )
    intake.ingest_folder(spark, str(source_dir), landing_dir)

    report_df = ingest.validate_landing(spark, landing_dir, str(tmp_path))
    assert sorted(
        report_df.select("file_id", "file_name", "good", "superseded").collect()
    ) == [
        (1, "a+b 1.csv", 1, False),
        (2, "c.csv", 1, True),
        (3, "c.csv", 2, False),
    ]


def run_landing_job(spark, tmp_path, files):
    landing_dir = write_landing_files(spark, tmp_path / "landing", files)
    job = LandingUpsert(spark, str(tmp_path / "job"), landing_dir)
    job.catch_up(landing.read_receipts(spark, landing_dir, stream=True))
    return job


def read_stored_invoices(spark, tmp_path):
    return sorted(
        row.invoice_no for row in spark.read.parquet(f"{tmp_path}/job/lines").collect()
    )


def test_upsert_handles_out_of_order_files(spark, awkward_rows, awkward_shop, tmp_path):
    files = random.Random(5).sample(
        awkward_rows["csv_files"], len(awkward_rows["csv_files"])
    )
    for start in range(3):
        job = run_landing_job(spark, tmp_path, files[start::3])
    assert_matches_sql(as_report(job.result()), CSV_LANDING_UPSERT_SQL, awkward_shop)
    assert job.lines().count() == sum(
        row.stored_lines for row in job.result().collect()
    )


def test_upsert_recovers_from_failed_partition_overwrite(spark, tmp_path, monkeypatch):
    initial_files = [
        make_file(1, "a", [HEADER, make_record("old a")]),
        make_file(2, "b", [HEADER, make_record("b")]),
        make_file(2_000, "c", [HEADER, make_record("old c")]),
    ]
    run_landing_job(spark, tmp_path, initial_files)

    def truncate_partition_and_fail(df, path, *columns):
        df.drop("shelf").limit(0).write.mode("overwrite").parquet(f"{path}/shelf=0")
        raise OSError("made-up failure")

    resent_files = [
        make_file(5_000, "a", [HEADER, make_record("new a")], 1),
        make_file(5_001, "c", [HEADER], 1),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(landed_files, "replace_partitions", truncate_partition_and_fail)
        run_landing_job(spark, tmp_path, resent_files)

    job = run_landing_job(spark, tmp_path, [make_file(5_002, "b", b"", 2)])
    assert read_stored_invoices(spark, tmp_path) == ["b", "new a"]
    expected = [("a", 5_000, 1, 2.5), ("b", 2, 1, 2.5), ("c", 5_001, 0, 0)]
    assert sorted(job.result().collect()) == expected


def test_upsert_writes_one_file_per_partition(spark, tmp_path):
    run_landing_job(
        spark,
        tmp_path,
        [make_file(n, str(n), [HEADER, make_record(str(n))]) for n in range(40)],
    )
    assert read_stored_invoices(spark, tmp_path) == sorted(map(str, range(40)))
    assert len(list(tmp_path.glob("job/lines/shelf=0/*.parquet"))) == 1


def test_delivery_deduplicates_stored_files_by_content(spark, tmp_path):
    files = [
        make_file(n, str(n), [HEADER, make_record(str(n % 3), "CAFÉ")])
        for n in range(6)
    ]
    landing_dir = write_landing_files(spark, tmp_path / "the landing", files)
    stored_contents = [
        path.read_bytes() for path in tmp_path.glob("the landing/files/*/*")
    ]
    assert sorted(stored_contents) == [file["content"] + b"\n" for file in files[:3]]
    lines_df = ingest.ingest_landing(spark, landing_dir, str(tmp_path))
    actual = lines_df.select("file_id", "invoice_no", "description").collect()
    assert sorted(actual) == [(n, str(n % 3), "CAFÉ") for n in range(6)]


def test_validation_results_match_for_direct_and_hadoop_writes(
    spark, tmp_path, monkeypatch
):
    # Synthetic files, intentionally malformed.
    contents = [
        [HEADER, make_record("1", "É"), make_record("2", quantity="two")],
        bytes(range(256)),
        b"",
    ]
    write_landing_files(
        spark,
        tmp_path,
        [make_file(n, str(n), content) for n, content in enumerate(contents)],
    )
    assert not list(tmp_path.glob("files/*/.*.crc"))
    monkeypatch.setattr(intake.files, "mounted_path", lambda spark, path: None)
    write_landing_files(
        spark,
        tmp_path,
        [make_file(n, str(n), content) for n, content in enumerate(contents, 3)],
    )

    report_df = ingest.validate_landing(spark, str(tmp_path), str(tmp_path)).orderBy(
        "file_id"
    )
    expected = [("accepted", 2, 1), ("missing_columns", 0, 0), ("empty", 0, 0)]
    assert report_df.select("verdict", "records", "good").collect() == expected * 2


def test_landed_files_are_loaded_without_file_listing(spark, tmp_path, monkeypatch):
    num_files = 2 * spark.sparkContext.defaultParallelism + 10
    monkeypatch.setattr(landing, "FILES_PER_TASK", 2)
    monkeypatch.setattr(landing, "BYTES_PER_BATCH", 1)
    files = [
        make_file(n, str(n), [HEADER, make_record(str(n))]) for n in range(num_files)
    ]
    for start in range(2):
        landing_dir = write_landing_files(spark, tmp_path / "landing", files[start::2])

    records_df = landing.read_records(
        landing.read_receipts(spark, landing_dir), landing_dir
    )
    assert not [name for name in records_df.inputFiles() if "/landing/files/" in name]
    assert records_df.rdd.getNumPartitions() == num_files // 2
    lines_df = ingest.ingest_landing(spark, landing_dir, str(tmp_path)).select(
        "file_id", "invoice_no"
    )
    assert sorted(lines_df.collect()) == [(n, str(n)) for n in range(num_files)]


def test_ingest_skips_missing_or_modified_files_and_loads_the_rest(spark, tmp_path):
    files = [make_file(n, str(n), [HEADER, make_record(str(n))]) for n in range(3)]
    landing_dir = write_landing_files(spark, tmp_path / "landing", files)
    missing_path, modified_path, intact_path = sorted(
        tmp_path.glob("landing/files/*/*")
    )
    missing_path.unlink()
    modified_path.write_bytes(modified_path.read_bytes().replace(b"MUG", b"JUG"))
    (line,) = ingest.ingest_landing(spark, landing_dir, str(tmp_path)).collect()
    assert files[line.file_id]["content"] + b"\n" == intact_path.read_bytes()


def test_validation_lists_only_hadoop_part_files(spark, tmp_path, monkeypatch):
    # Synthetic files, intentionally malformed.
    mixed_records = [
        HEADER,
        make_record("1", "É"),
        make_record("2", quantity="two"),
        make_record("3")[:-1],
    ]
    contents = [mixed_records, mixed_records, bytes(range(256)), b""]
    write_landing_files(
        spark,
        tmp_path,
        [make_file(n, str(n), content) for n, content in enumerate(contents)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(intake.files, "mounted_path", lambda spark, path: None)
        write_landing_files(
            spark,
            tmp_path,
            [make_file(4 + n, str(n), content) for n, content in enumerate(contents)],
        )

    records_df = landing.read_records(
        landing.read_receipts(spark, str(tmp_path)), str(tmp_path)
    )
    listed_files = [
        os.path.basename(name)
        for name in records_df.inputFiles()
        if "/receipts/" not in name
    ]
    assert sorted(listed_files) == sorted(
        path.name for path in tmp_path.glob("files/*/part-*")
    )
    report_df = ingest.validate_landing(spark, str(tmp_path), str(tmp_path))
    expected = [("accepted", 3, 1, 1, 1)] * 2
    expected += [("missing_columns", 0, 0, 0, 0), ("empty", 0, 0, 0, 0)]
    assert sorted(report_df.collect()) == [
        (n, str(n % 4), *expected[n % 4], n < 4) for n in range(8)
    ]


def test_large_hadoop_delivery_is_loaded_from_single_task_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake.files, "mounted_path", lambda spark, path: None)
    files = [
        make_file(n, str(n), [HEADER, make_record(str(n % 200), "CAFÉ")])
        for n in range(300)
    ]
    landing_dir = write_landing_files(spark, tmp_path / "the landing", files)

    shards = [
        list(path.glob("part-*"))
        for path in tmp_path.glob("the landing/files/*/shard=*")
    ]
    assert [len({path.name.split("-")[1] for path in shard}) for shard in shards] == [
        1,
        1,
        1,
    ]
    stored_contents = [path.read_bytes() for shard in shards for path in shard]
    assert sorted(stored_contents) == sorted(
        file["content"] + b"\n" for file in files[:200]
    )
    lines_df = ingest.ingest_landing(spark, landing_dir, str(tmp_path))
    actual = lines_df.select("file_id", "invoice_no", "description").collect()
    assert sorted(actual) == [(n, str(n % 200), "CAFÉ") for n in range(300)]


def test_validation_distinguishes_sharded_and_unsharded_hadoop_deliveries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake.files, "mounted_path", lambda spark, path: None)
    # Synthetic files, intentionally malformed.
    mixed_records = [
        HEADER,
        make_record("1", "É"),
        make_record("2", quantity="two"),
        make_record("3")[:-1],
    ]
    contents = [mixed_records, bytes(range(256)), b""]
    files = [make_file(n, str(n), contents[n % 3]) for n in range(303)]
    for delivery in (files[:150], files[150:300], files[300:], []):
        write_landing_files(spark, tmp_path, delivery)
    assert len({shard.parent for shard in tmp_path.glob("files/*/shard=*")}) == 2

    report_df = ingest.validate_landing(spark, str(tmp_path), str(tmp_path))
    expected = [
        ("accepted", 3, 1, 1, 1),
        ("missing_columns", 0, 0, 0, 0),
        ("empty", 0, 0, 0, 0),
    ]
    assert sorted(report_df.collect()) == [
        (n, str(n), *expected[n % 3], False) for n in range(303)
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_archive_validation_does_not_write_one_file_per_row(
    spark, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(intake.files, "mounted_path", lambda spark, path: None)
        monkeypatch.setattr(landing, "mounted_path", lambda spark, path: None)
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    # Synthetic files, intentionally malformed.
    malformed_records = [make_record("x", quantity="two"), make_record("y")[:-1]]
    files = [
        make_file(
            n, str(n % 200), [HEADER, make_record(str(n), "É"), *malformed_records]
        )
        for n in range(300)
    ]

    report_df = csv_file_validation(spark, write_shop_tables(tmp_path, csv_files=files))
    expected = [(n, str(n % 200), "accepted", 3, 1, 1, 1, n < 100) for n in range(300)]
    assert sorted(report_df.collect()) == expected
    assert 0 < sum(path.is_file() for path in tmp_path.glob("shared/**/*")) < 30


def write_packed_landing_files(spark, landing_dir, files):
    archive_df = spark.createDataFrame(
        to_arrow_table(files, schema.CSV_FILES_SCHEMA), schema.CSV_FILES_SCHEMA
    )
    intake.deliver_files(archive_df.coalesce(1), str(landing_dir), packed=True)
    return str(landing_dir)


def read_landed_records(spark, landing_dir, condition="true"):
    return landing.read_records(
        landing.read_receipts(spark, landing_dir).filter(condition), landing_dir
    )


def test_packed_and_unpacked_deliveries_return_same_records(spark, tmp_path):
    # Synthetic files, intentionally malformed.
    mixed_records = [
        HEADER,
        make_record("1", 'É, 7"\r\n'),
        make_record("2", quantity="two"),
        make_record("3")[:-1],
    ]
    contents = [mixed_records, mixed_records, [HEADER], bytes(range(256)), b"\n", b""]
    files = [make_file(n, str(n), content) for n, content in enumerate(contents)]
    files += [
        files[0],
        make_file(None, "unnumbered", mixed_records),
        {**files[0], "content": None},
    ]
    unpacked_dir = write_landing_files(spark, tmp_path / "loose", files * 2)
    write_landing_files(spark, tmp_path / "both kinds", files)
    for delivery in (files[1:3], files[:1] + files[3:], []):
        combined_dir = write_packed_landing_files(
            spark, tmp_path / "both kinds", delivery
        )

    for condition, expected_count in (("true", 38), ("file_id = 1", 8)):
        actual = Counter(read_landed_records(spark, combined_dir, condition).collect())
        assert actual == Counter(
            read_landed_records(spark, unpacked_dir, condition).collect()
        )
        assert actual.total() == expected_count


def test_packed_file_is_skipped_when_modified_or_missing_receipt(spark, tmp_path):
    files = [make_file(n, str(n), [HEADER, make_record(str(n))]) for n in range(3)]
    landing_dir = write_packed_landing_files(spark, tmp_path / "landing", files)
    (part_file,) = tmp_path.glob("landing/files/*/pack/part-*")
    modified_row, unmatched_row, intact_row = pq.read_table(part_file).to_pylist()
    modified_row["content"] = modified_row["content"].replace(b"MUG", b"JUG")
    unmatched_row["file_id"] = 9
    part_file.unlink()
    pq.write_table(
        pa.Table.from_pylist([modified_row, unmatched_row, intact_row]),
        part_file.with_name("new.parquet"),
    )
    lines_df = landing.select_valid_lines(read_landed_records(spark, landing_dir))
    assert lines_df.select("file_id", "invoice_no").collect() == [(2, "2")]


def test_packed_duplicates_are_repartitioned_in_one_shuffle_without_sorting(
    unusual_spark, tmp_path, monkeypatch
):
    num_tasks = unusual_spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(landing, "FILES_PER_TASK", 50)
    files = [make_file(n, str(n), [HEADER]) for n in range(50 * num_tasks)]
    records_df = read_landed_records(
        unusual_spark, write_packed_landing_files(unusual_spark, tmp_path, files)
    )
    plan = records_df._jdf.queryExecution().executedPlan().toString()
    # Expect one exchange for the file contents and one for the receipts.
    assert plan.count("Exchange") == 2 and "Sort" not in plan
    partition_sizes = records_df.rdd.glom().map(len).collect()
    assert (len(partition_sizes), sum(partition_sizes)) == (num_tasks, len(files))
    assert max(partition_sizes) < 100
