"""Loading saved broker records into a raw table, more than once."""

from __future__ import annotations

import base64
import json
import uuid

import pytest

from granary.sources import broker
from granary.sources.catalog import create_database, create_table, drop_database
from tests.conftest import assert_same_rows


def save(path, offsets, key="7"):
    # Made-up clicks; the text has a quote, a line break and a letter outside ASCII.
    text = lambda s: base64.b64encode(s.encode()).decode() if s is not None else None
    value = lambda i: json.dumps({"event_id": i, "ts": "2025-01-02T03:04:05.000006", "event_type": 'a"\nä', "value": 0.1, "props": None})
    path.write_text("".join(json.dumps({"key": text(key), "value": text(value(i)), "topic": "t", "partition": 0, "offset": i, "timestamp": 5}) + "\n"
                            for i in offsets))


@pytest.fixture
def database(spark, tmp_path):
    name = f"records_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "database"))
    yield name
    drop_database(spark, name)


def test_only_new_records_are_added(spark, tmp_path, database):
    files = tmp_path / "files"
    files.mkdir()
    save(files / "a.json", [0, 1, 1])
    assert broker.load_records(spark, str(files), database).count() == 2
    save(files / "b.json", [1, 2], key=None)
    rows = broker.clicks(broker.load_records(spark, str(files), database)).selectExpr(
        "offset", "user_id", "event_id", "cast(ts as string)", "event_type", "value", "props").collect()
    rest = ("2025-01-02 03:04:05.000006", 'a"\nä', 0.1, None)
    assert_same_rows(rows, [(0, 7, 0, *rest), (1, 7, 1, *rest), (2, None, 2, *rest)])


def test_a_table_with_other_columns_is_refused(spark, tmp_path, database):
    files = tmp_path / "files"
    files.mkdir()
    save(files / "a.json", [0])
    create_table(spark, f"{database}.raw_records", broker.RECORD.replace("offset BIGINT", "offset INT"))
    with pytest.raises(ValueError, match="offset"):
        broker.load_records(spark, str(files), database)
