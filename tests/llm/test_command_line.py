from viatica.llm.__main__ import main
from viatica.sources.store import Store


def test_secret_scan_ledger_writes_are_idempotent(spark, sample_tables, tmp_path):
    versions = []
    for name in ("first", "second"):
        main(
            [
                "document_secrets",
                sample_tables,
                f"{tmp_path}/{name}",
                "--ledger",
                f"{tmp_path}/ledger",
            ]
        )
        versions.append(Store(spark, tmp_path / "ledger").version)
        assert (
            not spark.read.parquet(f"{tmp_path}/{name}").filter("spans != ''").isEmpty()
        )
    assert versions[0] == versions[1] > 0


def test_archive_is_written_to_requested_path(spark, sample_tables, tmp_path):
    main(
        [
            "archived_pages",
            sample_tables,
            f"{tmp_path}/records",
            "--archive",
            f"{tmp_path}/archive",
        ]
    )
    assert list(tmp_path.glob("archive/*.warc.zst"))
