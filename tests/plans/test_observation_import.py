"""Test restoring observations from a backup. All documents are synthetic."""

import json

from ledgerwind.plans.weather.export import import_collection
from tests.support import collect_rows, count_input_rows


def make_observation(city_id, city_name, ingest_time=0):
    return {
        "city": {"id": city_id, "name": city_name},
        "obs_time": {"$date": 1000},
        "ingest_time": {"$date": ingest_time},
    }


def write_backup(path, documents):
    path.write_text("\n".join(map(json.dumps, documents)))
    return str(path)


def test_import_scans_backup_once(spark, tmp_path):
    backup_path = write_backup(
        tmp_path / "backup.json", [make_observation(n, "A") for n in range(500)]
    )
    assert (
        count_input_rows(
            spark,
            lambda: import_collection(spark, backup_path, str(tmp_path / "restored")),
        )
        == 500
    )


def test_import_is_idempotent_and_deduplicates_including_null_keys(spark, tmp_path):
    documents = [
        make_observation(city_id, name, ingest_time)
        for city_id in (1, None)
        for name, ingest_time in (("B", 9), (" A ", 2))
    ]
    backup_path = write_backup(tmp_path / "backup.json", documents * 2)
    for _ in range(2):
        restored_df = import_collection(spark, backup_path, str(tmp_path / "restored"))
        assert collect_rows(restored_df.select("city_id", "city.name", "weather")) == [
            (1, " A ", None),
            (None, " A ", None),
        ]
