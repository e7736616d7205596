"""Profile jobs over plain export files, run again and again into one folder."""

import os

import pytest

from eventlens.functions.country_codes import code_pairs
from eventlens.operators import graph
from eventlens.schema import EVENT_COLUMNS, require_event_schema


def _line(event_id, day, tone):
    """A made-up event between a located actor with a religion code and an unknown one."""
    fields = dict.fromkeys(EVENT_COLUMNS, "")
    fields |= {
        "globalEventID": str(event_id), "day": day, "dateAdded": day, "quadClass": "1", "goldstein": "2.0", "avgTone": tone,
        "actor1Code_religion1Code": "CHR", "actor1Geo_countryCode": "FR",
    }
    return "\t".join(fields.values())


def _write(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.writelines(f"{line}\n" for line in lines)
    return os.path.join(folder, name)


def test_jobs_reject_another_layout(spark, tiny_dir):
    events = spark.read.parquet(f"{tiny_dir}/news_events.parquet")
    assert require_event_schema(events) is events
    with pytest.raises(ValueError, match="goldstein"):
        require_event_schema(events.drop("goldstein"))


def test_geo_codes_of_the_archive_have_a_country(spark, tiny_dir):
    events = spark.read.parquet(f"{tiny_dir}/news_events.parquet")
    seen = {r[0] for r in events.select("actor1Geo_countryCode").distinct().collect()} - {None}
    assert {"PH", "RP", "GL"} <= {fips for fips, _ in code_pairs()} and len(seen - {fips for fips, _ in code_pairs()}) == 0


def test_long_chains_are_one_component(spark):
    nodes = spark.createDataFrame([(i,) for i in range(60)], "node int")
    edges = spark.createDataFrame([(i, i + 1) for i in range(49)] + [(51, 50), (55, 55)], "a int, b int")
    labels = {r.node: r.label for r in graph.connected_components(nodes, edges).collect()}
    assert labels == {i: 0 if i < 50 else 50 if i < 52 else i for i in range(60)}
