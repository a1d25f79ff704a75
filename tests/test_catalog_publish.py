"""Landing CSV → typed tables → documented schema with certified views; quality reports."""

from __future__ import annotations

import csv
import gzip
import os

import pytest

from kitbase import documentation
from pyspark.sql import functions as F

from kitbase.operators import hierarchy, quality, silver
from kitbase.plans import jobs, semantic_layer
from kitbase.schemas import CATALOG_TABLES, SCHEMAS
from kitbase.sources import landing
from kitbase.sources.tables import read_table
from tests.compare import rows


def write_csv(path, header, records, compressed=False):
    """Comma-separated, double-quoted with doubled quotes, empty field for NULL, flags as t/f."""
    def cell(v):
        if v is None:
            return ""
        if isinstance(v, bool):
            return "t" if v else "f"
        return str(v)

    opener = gzip.open if compressed else open
    with opener(path, "wt", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, doublequote=True)
        w.writerow(header)
        for r in records:
            w.writerow([cell(v) for v in r])


def export_tables(spark, tables_dir, landing_dir, compressed=False):
    os.makedirs(landing_dir, exist_ok=True)
    for name in CATALOG_TABLES:
        df = read_table(spark, tables_dir, name)
        cols = list(reversed(df.columns)) + ["extra_column"]
        recs = [tuple(r[c] for c in cols[:-1]) + ("ignored",) for r in df.collect()]
        write_csv(landing.landed_file(landing_dir, name, compressed), cols, recs, compressed)


@pytest.mark.parametrize("compressed", [False, True])
def test_csv_round_trip_keeps_every_value(spark, data_root, scratch, compressed):
    tables_dir = f"{data_root}/odd"
    export_tables(spark, tables_dir, scratch, compressed)
    typed = jobs.typed_tables_from_csv(spark, scratch, compressed)
    for name in CATALOG_TABLES:
        original = read_table(spark, tables_dir, name)
        got = typed[name]
        assert got.schema.simpleString() == SCHEMAS[name].simpleString()
        # Empty text lands as NULL, so compare with empty strings mapped to NULL.
        want = original.select(*[
            (F.nullif(original[c], F.lit("")) if original.schema[c].dataType.simpleString() == "string"
             else original[c]).alias(c)
            for c in original.columns])
        assert rows(got.toPandas(), got.columns) == rows(want.toPandas(), want.columns), name


def test_dirty_csv_quotes_commas_and_unicode(spark, scratch):
    # Made-up set names for the test, with a comma, doubled quotes, blanks and non-Latin letters.
    recs = [("1-1", 'Big, "Quoted" Set', "2020", "3", "10", "x"), ("2-1", "  Ä ß 東京  ", "1999", "", "", "y"),
            ("3-1", None, "", "7", "0", "z")]
    write_csv(f"{scratch}/brick_sets.csv", ["name", "set_num", "year", "theme_id", "num_parts", "junk"],
              [(r[1], r[0], r[2], r[3], r[4], r[5]) for r in recs])
    df = landing.load_catalog_table(landing.read_landed_csv(spark, f"{scratch}/brick_sets.csv"), "brick_sets")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("1-1", 'Big, "Quoted" Set', 2020, 3, 10), ("2-1", "  Ä ß 東京  ", 1999, None, None),
                   ("3-1", None, None, 7, 0)]


def test_flags_decode_only_exact_t(spark, scratch):
    write_csv(f"{scratch}/colors.csv", ["id", "name", "rgb", "is_trans"],
              [("1", "a", "FFFFFF", "t"), ("2", "b", "000000", "f"), ("3", "c", None, None), ("4", "d", "1", "True")])
    df = landing.load_catalog_table(landing.read_landed_csv(spark, f"{scratch}/colors.csv"), "colors")
    assert {r.id: r.is_trans for r in df.collect()} == {1: True, 2: False, 3: None, 4: False}


def test_semantic_layer_publishes_documented_tables_and_views(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    schema = jobs.publish_semantic_layer(spark, jobs.typed_tables_from_folder(spark, tables_dir))
    objects = {r.object_name: (r.object_type, r.has_comment) for r in semantic_layer.list_objects(spark, schema).collect()}
    assert objects == {**{t: ("TABLE", True) for t in CATALOG_TABLES},
                       **{v: ("VIEW", True) for v in ("ip_dependency_flag", "set_complexity_score", "figure_density")}}
    cols = {c.name: c.description for c in spark.catalog.listColumns(f"{schema}.themes")}
    assert cols["is_licensed_root"] == documentation.COLUMN_COMMENTS["themes"]["is_licensed_root"]
    assert all(cols.values())
    for view in ("ip_dependency_flag", "set_complexity_score", "figure_density"):
        got = spark.table(f"{schema}.{view}")
        want = getattr(jobs, view)(spark, tables_dir)
        assert rows(got.toPandas(), want.columns) == rows(want.toPandas(), want.columns), view


def test_comments_with_quotes_and_backslashes_are_stored_verbatim(spark, scratch):
    schema = "kitbase_comment_test"
    semantic_layer.create_schema(spark, schema, f"{scratch}/{schema}.db")
    text = 'it\'s "quoted" and has a back\\slash'
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    semantic_layer.overwrite_table(spark, df, f"{schema}.t", text, {"name": text})
    table = [t for t in spark.catalog.listTables(schema) if t.name == "t"][0]
    assert table.description == text
    assert {c.name: c.description for c in spark.catalog.listColumns(f"{schema}.t")}["name"] == text
    # A reload replaces the schema; comments are applied again with it.
    semantic_layer.overwrite_table(spark, df, f"{schema}.t", text, {"name": text})
    assert [t for t in spark.catalog.listTables(schema) if t.name == "t"][0].description == text


def test_key_violations_report_planted_faults(spark):
    frames = {n: spark.createDataFrame([], SCHEMAS[n]) for n in
              ("brick_sets", "themes", "parts", "colors", "inventories", "inventory_parts", "minifigs",
               "inventory_minifigs", "set_prices", "set_retirements")}
    frames["themes"] = spark.createDataFrame([(1, "a", None), (1, "b", None), (2, "c", 9), (3, "d", None)],
                                             SCHEMAS["themes"])
    frames["brick_sets"] = spark.createDataFrame([("S", "n", 2020, 1, 1), ("T", "n", 2020, 5, 1),
                                                  ("U", "n", 2020, 5, 1), ("V", "n", 2020, None, 1)],
                                                 SCHEMAS["brick_sets"])
    got = {(r.check_kind, r.table_name, r.column_name): (r.bad_rows, r.bad_keys)
           for r in quality.key_violations(frames).collect()}
    assert len(got) == 16
    assert got[("duplicate", "themes", "id")] == (2, 1)
    assert got[("orphan", "themes", "parent_id")] == (1, 1)
    assert got[("orphan", "brick_sets", "theme_id")] == (2, 1)
    assert got[("orphan", "inventory_parts", "color_id")] == (0, 0)


def test_data_dictionary_lists_every_column(spark, data_root):
    out = jobs.data_dictionary(spark, f"{data_root}/sf0.001")
    got = {(r.table_name, r.column_name): (r.data_type, r.ordinal) for r in out.collect()}
    want = {(t, f.name): (f.dataType.simpleString(), i + 1) for t in CATALOG_TABLES
            for i, f in enumerate(SCHEMAS[t].fields)}
    assert got == want
    assert out.where("comment IS NULL").count() == 0


def test_silver_layer_adds_up(spark, data_root):
    out = {r.table_name: r for r in jobs.catalog_silver_clean(spark, f"{data_root}/odd").collect()}
    assert set(out) == set(CATALOG_TABLES)
    assert all(r.bronze_rows == r.silver_rows + r.rejected_rows for r in out.values())
    assert out["inventory_parts"].rejected_rows > 0


def test_silver_keeps_repeated_lines_and_gives_one_reason_per_row(spark):
    raw = {n: spark.createDataFrame([], SCHEMAS[n]) for n in CATALOG_TABLES}
    raw["brick_sets"] = spark.createDataFrame([("A", "a", 2020, 1, 1)] * 3, SCHEMAS["brick_sets"])
    raw["inventories"] = spark.createDataFrame([(1, 1, "A"), (2, 1, "B"), (2, 1, "B"), (None, 1, "B")], SCHEMAS["inventories"])
    raw["inventory_parts"] = spark.createDataFrame([(1, "p", 1, 1, False)] * 2 + [(2, "p", 1, 1, False)] * 3,
                                                   SCHEMAS["inventory_parts"])
    judged = silver.bronze_to_silver(raw)
    got = {n: sorted((r.reason or "", r.copies) for r in judged[n].collect())
           for n in ("brick_sets", "inventories", "inventory_parts")}
    assert got == {
        "brick_sets": [("", 1), ("repeated_row", 2)],
        "inventories": [("", 1), ("null_key", 1), ("orphan_set_num", 1), ("repeated_row", 1)],
        "inventory_parts": [("", 1), ("", 1)] + [("orphan_inventory_id", 1)] * 3,
    }


def test_publishing_again_replaces_the_schema(spark, data_root):
    typed = jobs.typed_tables_from_folder(spark, f"{data_root}/sf0.001")
    # Without themes no set can be flagged, so nothing of the first load may be left.
    for themes, flagged in ((typed["themes"], True), (typed["themes"].limit(0), False)):
        assert jobs.publish_semantic_layer(spark, typed | {"themes": themes}, schema="kitbase_named") == "kitbase_named"
        assert semantic_layer.list_objects(spark, "kitbase_named").count() == 11
        assert (spark.table("kitbase_named.ip_dependency_flag").count() > 0) == flagged


def test_licensed_root_flag_is_never_null(spark, data_root):
    flagged = hierarchy.licensed_root_flag(read_table(spark, f"{data_root}/odd", "themes"), jobs.LICENSED_ROOT_IDS)
    assert flagged.where("is_licensed_root IS NULL").count() == 0
    assert {r.id for r in flagged.where("is_licensed_root").collect()} <= set(jobs.LICENSED_ROOT_IDS)


def test_silver_layer_types_text_and_rejects_bad_values(spark):
    text = "set_num string, name string, year string, theme_id string, num_parts string"
    raw = {n: spark.createDataFrame([], SCHEMAS[n]) for n in CATALOG_TABLES}
    raw["brick_sets"] = spark.createDataFrame(
        [("1-1", "a", " 2020 ", "3", "10"), ("2-1", "b", "x", "3", "1.5"), ("3-1", "c", "2021", "", None),
         ("1-1", "a", " 2020 ", "3", "10"), ("4-1", "d", "2019", "3", "5"), ("4-1", "e", "2019", "3", "5")], text)
    judged = silver.bronze_to_silver(raw)["brick_sets"]
    got = sorted(tuple(r) for r in silver.silver_rows(judged).collect())
    assert got == [("1-1", "a", 2020, 3, 10), ("3-1", "c", 2021, None, None), ("4-1", "e", 2019, 3, 5)]
    rejects = {r.reason: r for r in judged.where("reason IS NOT NULL").collect()}
    assert set(rejects) == {"bad_value:year,num_parts", "duplicate_key", "repeated_row"}
    assert '"num_parts":"1.5"' in rejects["bad_value:year,num_parts"].raw
