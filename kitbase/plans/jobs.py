"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads whole tables and returns a DataFrame; nothing is collected.
Parameters that belong to one dataset (licensed root ids, reference dates) are
keyword arguments with the values used for the bundled catalog.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitbase import documentation
from kitbase.operators import calibration, cox, events, explore, feed, hierarchy, history, inventory, metrics, prices, quality, risk, silver, similarity
from kitbase.plans import semantic_layer
from kitbase.plans.workspace import new_work_dir, written
from kitbase.sources import landing
from kitbase.schemas import CATALOG_TABLES, RAW_TABLES, SIDE_TABLES
from kitbase.sources.tables import Tables, table_path
from kitbase.streaming import increments
from kitbase.streaming.score_store import ScoreStore
from kitbase.streaming.stores import PriceStore

# Licensed root theme ids configured for the bundled catalog.
LICENSED_ROOT_IDS = (2, 5, 9, 14, 17, 23, 31, 40, 77, 164, 594)
AS_OF_YEAR = 2025


class Catalog:
    """Derived building blocks shared by the jobs, built lazily from one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, licensed_ids=LICENSED_ROOT_IDS):
        self.t = Tables(spark, tables_dir)
        self.licensed_ids = tuple(licensed_ids)
        self._walk = None
        self._colour_lines = None
        self._lines_shared = False

    def latest(self) -> DataFrame:
        return inventory.latest_inventory(self.t.inventories)

    def colour_lines(self) -> DataFrame:
        if self._colour_lines is None:
            self._colour_lines = inventory.colour_lines(self.latest(), self.t.inventory_parts)
        return self._colour_lines

    def share_lines(self) -> None:
        """Checkpoint the line counts, for plans that combine several line metrics."""
        if not self._lines_shared:
            self._colour_lines = self.colour_lines().checkpoint()
            self._lines_shared = True

    def counts(self) -> DataFrame:
        return inventory.non_spare_counts(self.colour_lines())

    def figures(self) -> DataFrame:
        return inventory.figure_counts(self.latest(), self.t.inventory_minifigs)

    def walk(self) -> DataFrame:
        """Each theme's ancestor chain, materialised once per catalog.

        The result is written, so that plans using both the lineage and the
        licence flags run the walk once, start from a short lineage and know
        that the table is small.
        """
        if self._walk is None:
            self._walk = written(hierarchy.theme_walk(self.t.themes), "themes")
        return self._walk

    def licensed(self) -> DataFrame:
        return hierarchy.licensed_themes(self.walk(), self.licensed_ids)

    def lineage(self) -> DataFrame:
        return hierarchy.theme_lineage(self.walk())

    def flags(self) -> DataFrame:
        return metrics.ip_dependency_flag(self.t.brick_sets, self.licensed())

    def scores(self) -> DataFrame:
        return metrics.set_complexity_score(self.counts(), self.t.brick_sets)

    def density(self) -> DataFrame:
        return metrics.figure_density(self.counts(), self.figures())

    def profile(self) -> DataFrame:
        self.share_lines()
        return metrics.set_profile(self.t.brick_sets, self.flags(), self.scores(), self.density())

    def trans(self) -> DataFrame:
        return inventory.transparent_ratio(self.colour_lines(), self.t.colors)

    def segments(self) -> DataFrame:
        return explore.set_segments(self.profile(), self.trans())

    def current_prices(self) -> DataFrame:
        return prices.price_index(self.t.set_prices)

    def premium(self) -> DataFrame:
        return metrics.secondary_market_premium(self.current_prices())

    def feature_base(self) -> DataFrame:
        return risk.feature_base(self.profile(), self.trans())

    def features(self, as_of_year: int) -> DataFrame:
        return risk.with_age_bin(self.feature_base(), as_of_year)

    def with_root(self, keyed_by_set: DataFrame) -> DataFrame:
        """Attach each set's root theme; sets of unmapped themes drop out."""
        themed = keyed_by_set.join(self.t.brick_sets.select("set_num", "theme_id"), "set_num")
        return hierarchy.sets_with_root(themed, self.lineage())


# Current bills of materials and certified metrics


def latest_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Catalog(spark, tables_dir).latest()


def non_spare_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Catalog(spark, tables_dir).counts()


def theme_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return metrics.theme_average(c.counts(), c.t.brick_sets)


def metric_view(spark: SparkSession, tables_dir: str, view: str, schema: str | None = None) -> DataFrame:
    """Publish one certified metric as a documented view over the tables it reads, and query it."""
    schema = schema_for(spark, view, schema)
    locations = {n: table_path(tables_dir, n) for n in semantic_layer.METRIC_TABLES[view]}
    semantic_layer.attach_catalog(spark, schema, locations, LICENSED_ROOT_IDS)
    semantic_layer.publish_metric(spark, schema, view)
    return spark.table(f"`{schema}`.`{view}`")


def set_complexity_score(spark: SparkSession, tables_dir: str, schema: str | None = None) -> DataFrame:
    return metric_view(spark, tables_dir, "set_complexity_score", schema)


def figure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Catalog(spark, tables_dir).figures()


def figure_density(spark: SparkSession, tables_dir: str, schema: str | None = None) -> DataFrame:
    return metric_view(spark, tables_dir, "figure_density", schema)


def licensed_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Catalog(spark, tables_dir).licensed()


def licensed_root_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes with the licensed-root flag, written as a table and read back."""
    c = Catalog(spark, tables_dir)
    out = new_work_dir(spark, "themes_flagged")
    hierarchy.licensed_root_flag(c.t.themes, c.licensed_ids).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ip_dependency_flag(spark: SparkSession, tables_dir: str, schema: str | None = None) -> DataFrame:
    return metric_view(spark, tables_dir, "ip_dependency_flag", schema)


def set_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical profile, written as a table under the shared folder and read back."""
    out = new_work_dir(spark, "set_profile")
    Catalog(spark, tables_dir).profile().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def top_complex_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return metrics.top_complex_sets(c.scores(), c.t.brick_sets, k=10)


def theme_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Catalog(spark, tables_dir).lineage()


def theme_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return hierarchy.theme_breakdown(c.t.brick_sets, c.t.themes, c.lineage())


def hierarchy_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return hierarchy.hierarchy_faults(c.walk())


# Line rollups


def transparent_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Catalog(spark, tables_dir).trans()


def part_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return inventory.part_totals(c.latest(), c.t.inventory_parts)


def material_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return inventory.material_mix(c.latest(), c.t.inventory_parts, c.t.parts)


def premium_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return inventory.premium_figures(c.latest(), c.t.inventory_minifigs, c.t.minifigs)


# Exploration


def sets_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.sets_per_year(Tables(spark, tables_dir).brick_sets)


def licensed_vs_original(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.licensed_vs_original(Catalog(spark, tables_dir).flags())


def complexity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.complexity_histogram(Catalog(spark, tables_dir).scores(), 0.0, 5.0, 10)


def set_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Catalog(spark, tables_dir).segments()


def age_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.age_bins(Tables(spark, tables_dir).brick_sets, AS_OF_YEAR)


def retirement_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return explore.retirement_candidates(t.brick_sets, t.inventories, AS_OF_YEAR)


def approx_distinct_parts_by_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    # Inventories get their root before they meet the lines, which are then shuffled only once.
    roots = c.with_root(c.latest()).select("inventory_id", "root_id")
    lines = inventory.current_lines(roots, c.t.inventory_parts.select("inventory_id", "part_num", "is_spare"))
    return explore.approx_distinct_parts_by_root(lines)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.approx_score_quantiles(Catalog(spark, tables_dir).scores())


def frequent_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    lines = inventory.current_lines(c.latest(), c.t.inventory_parts.select("inventory_id", "part_num", "is_spare"))
    return explore.frequent_parts(lines, 0.01)


def spare_inflation_by_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return explore.spare_inflation_by_root(c.with_root(inventory.part_totals(c.latest(), c.t.inventory_parts)))


def collector_share_by_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return explore.collector_share_by_root(c.with_root(c.segments()))


def complexity_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.complexity_trend_by_year(Catalog(spark, tables_dir).profile())


def theme_complexity_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether themes grow more complex: mean certified score per root theme and release year."""
    c = Catalog(spark, tables_dir)
    return explore.theme_complexity_drift(c.with_root(c.profile()))


def part_color_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which part and colour pairs the current bills of materials use most, in lines and in sets."""
    c = Catalog(spark, tables_dir)
    lines = inventory.current_lines(
        c.latest(), c.t.inventory_parts.select("inventory_id", "part_num", "color_id", "is_spare"))
    return explore.part_color_popularity(lines)


def complexity_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets whose standing depends on counting lines or pieces."""
    c = Catalog(spark, tables_dir)
    c.share_lines()
    return metrics.complexity_by_quantity(c.colour_lines(), c.scores(), explore.COMPLEX_CUTOFF)


def exclusive_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many elements of each set occur in no other set."""
    c = Catalog(spark, tables_dir)
    return inventory.exclusive_elements(inventory.current_lines(
        c.latest(), c.t.inventory_parts.select("inventory_id", "part_num", "color_id", "is_spare")))


def element_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each element, how many live sets still use it, and since when none does."""
    c = Catalog(spark, tables_dir)
    retired = risk.retirement_dates(c.t.set_retirements).where(F.col("retired_on") <= F.lit(SCORE_DATE))
    # Inventories get their set's retirement before they meet the lines, which are far more.
    dated = c.latest().join(retired.select("set_num", "retired_on"), "set_num", "left")
    return inventory.element_availability(inventory.current_lines(
        dated, c.t.inventory_parts.select("inventory_id", "part_num", "color_id", "is_spare")))


def similar_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each set the ten sets most alike in their pieces: substitutes for retiring sets, and reissues."""
    c = Catalog(spark, tables_dir)
    lines = inventory.current_lines(c.latest(), c.t.inventory_parts.select("inventory_id", "part_num", "color_id", "quantity", "is_spare"))
    amounts = written(similarity.element_amounts(lines), "similar_sets")
    return similarity.similar_sets(amounts, written(similarity.equal_sets(amounts), "similar_sets"))


# Prices


def set_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.set_price_history(Tables(spark, tables_dir).set_prices)


def premium_around_retirement(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return prices.premium_around_retirement(
        prices.set_price_history(c.t.set_prices), c.flags(), risk.retirement_dates(c.t.set_retirements))


def premium_at_retirement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What retirement does to the price: each retired set's last resale premium before it and its first one after."""
    c = Catalog(spark, tables_dir)
    premiums = prices.premium_at_retirement(c.t.set_prices, risk.retirement_dates(c.t.set_retirements))
    return premiums.join(c.flags().select("set_num", "ip_dependent"), "set_num", "left").select(
        "set_num", "ip_dependent", "retired_on", "before_on", "premium_before", "after_on", "premium_after", "premium_change")


def resale_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return prices.resale_price_index(prices.set_price_history(c.t.set_prices), c.flags())


def secondary_market_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Catalog(spark, tables_dir).premium()


def figure_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures whose sets resell above their theme's usual premium."""
    c = Catalog(spark, tables_dir)
    return prices.figure_premium(c.premium(), c.t.brick_sets, c.latest(), c.t.inventory_minifigs, c.t.minifigs)


def premium_by_licence(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    joined = c.premium().join(c.flags().select("set_num", "ip_dependent"), "set_num")
    return explore.premium_summary(joined, "ip_dependent")


def premium_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    joined = c.premium().join(c.segments().select("set_num", "ip_dependent", "collector"), "set_num")
    return explore.premium_summary(joined, "ip_dependent", "collector")



# Data quality


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys and orphan references; the summary is written as a table and read back."""
    t = Tables(spark, tables_dir)
    report = quality.key_violations({n: t.get(n) for n in CATALOG_TABLES + SIDE_TABLES})
    out = new_work_dir(spark, "key_violations")
    report.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def repeated_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.repeated_rows_audit({n: t.get(n) for n in CATALOG_TABLES + SIDE_TABLES + RAW_TABLES})


def data_dictionary(spark: SparkSession, tables_dir: str, schema: str | None = None) -> DataFrame:
    """One row per catalog column, with the comment as stored in the catalog.

    The tables are attached in place as documented external tables of a
    schema (metadata only), then profiled; comments are read back from the catalog.
    """
    schema = schema_for(spark, "data_dictionary", schema)
    tables, stored = {}, {}
    for name in CATALOG_TABLES:
        semantic_layer.attach_table(spark, schema, name, table_path(tables_dir, name),
                                    documentation.TABLE_COMMENTS[name], documentation.COLUMN_COMMENTS[name])
        tables[name] = spark.table(f"`{schema}`.`{name}`")
        stored[name] = {f.name: f.metadata.get("comment") for f in tables[name].schema.fields}
    return quality.data_dictionary(tables, stored)


# Supplier feed


def feed_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed with reject reasons; valid rows and quarantined rejects are written apart."""
    validated = feed.validate_feed(Tables(spark, tables_dir).inventory_feed)
    out = new_work_dir(spark, "feed_validate")
    feed.write_validated(validated, out)
    return spark.read.parquet(f"{out}/valid").unionByName(spark.read.parquet(f"{out}/rejected"))


def feed_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_batch_report(Tables(spark, tables_dir).inventory_feed)


def feed_inventory_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed.inventory_changes(t.inventory_parts, feed.valid_feed_lines(t.inventory_feed))


def _valid_feed(t: Tables, out: str) -> DataFrame:
    """The valid feed lines, written under `out` beside the quarantined rejects and read back."""
    feed.write_validated(feed.validate_feed(t.inventory_feed.dropDuplicates(list(feed.FEED_COLUMNS))), f"{out}/feed")
    return t.spark.read.parquet(f"{out}/feed/valid")


def inventory_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inventory line with the batches between which it held; rejected feed rows are quarantined."""
    t, out = Tables(spark, tables_dir), new_work_dir(spark, "inventory_line_history")
    history.inventory_line_history(t.inventory_parts, _valid_feed(t, out)).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def incremental_complexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sets that become, or stop being, unusually complex with each weekly batch of the feed."""
    t, out = Tables(spark, tables_dir), new_work_dir(spark, "incremental_complexity")
    store = ScoreStore(spark, f"{out}/scores", t.inventories, t.brick_sets)
    store.start(t.inventory_parts)
    return store.apply(_valid_feed(t, out))


def _merged_lines(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Validate and quarantine the feed, merge it, write the merged lines; returns their folder."""
    t = Tables(spark, tables_dir)
    merged = feed.merge_feed(t.inventory_parts, _valid_feed(t, out))
    merged.write.mode("overwrite").parquet(f"{out}/inventory_parts")
    return f"{out}/inventory_parts"


def feed_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """inventory_parts after the feed merge, written under the shared folder and read back."""
    return spark.read.parquet(_merged_lines(spark, tables_dir, new_work_dir(spark, "feed_merge")))


def weekly_refresh(spark: SparkSession, tables_dir: str, schema: str | None = None) -> DataFrame:
    """Merge the feed, republish the three certified views over the merged lines, and return the score view."""
    merged = _merged_lines(spark, tables_dir, new_work_dir(spark, "weekly_refresh"))
    needed = {n for tables in semantic_layer.METRIC_TABLES.values() for n in tables}
    locations = {n: table_path(tables_dir, n) for n in sorted(needed)} | {"inventory_parts": merged}
    schema = schema_for(spark, "weekly_refresh", schema)
    semantic_layer.attach_catalog(spark, schema, locations, LICENSED_ROOT_IDS)
    semantic_layer.publish_metric_views(spark, schema)
    return spark.table(f"`{schema}`.`set_complexity_score`")


# Recorded sessions

# Section removed by cut_events, both ends inclusive.
CUT_START = dt.datetime(2026, 9, 1)
CUT_END = dt.datetime(2026, 9, 30, 23, 59, 59, 999999)
# Section replayed twice as fast by retime_events.
RETIME_START = dt.datetime(2026, 10, 1)
RETIME_END = dt.datetime(2026, 10, 8)


def redact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redacted recording log, written under the shared folder and read back."""
    out = new_work_dir(spark, "redact_events")
    events.redact_events(Tables(spark, tables_dir).recording_events).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cut_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.cut_events(Tables(spark, tables_dir).recording_events, CUT_START, CUT_END)


def inject_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.inject_events(Tables(spark, tables_dir).recording_events)


def retime_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.retime_events(Tables(spark, tables_dir).recording_events, RETIME_START, RETIME_END, 2)


def speed_up_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.speed_up_waits(Tables(spark, tables_dir).recording_events)


def event_bookmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_bookmarks(Tables(spark, tables_dir).recording_events)


def recording_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.recording_session_summary(Tables(spark, tables_dir).recording_events)


def session_step_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each form submission of the recorded sessions through errors and retries to its outcome."""
    return events.submission_attempts(Tables(spark, tables_dir).recording_events)


# Retirement risk

# Labels: sets live at the cutoff, positive when retired within the horizon.
LABEL_CUTOFF = dt.date(2025, 6, 30)
LABEL_HORIZON_MONTHS = 18
# Scoring date for live sets, and the censoring date of survival curves.
SCORE_DATE = dt.date(2026, 12, 31)
UPLIFT_FACTOR = 1.3


class RiskRun:
    """Retirement-risk tables under a fresh folder, a fitted pipeline saved beside them, and scored live sets.

    Each table is written when first needed, which cuts its lineage: fitting
    (many passes over the training rows) rereads small tables instead of
    recomputing metrics. With `model_path`, a saved pipeline scores and none is fitted.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, with_flag: bool = True, algorithm: str = "logistic",
                 model_path: str | None = None):
        self.spark = spark
        self.c = Catalog(spark, tables_dir)
        self.with_flag = with_flag
        self.algorithm = algorithm
        self.model_path = model_path
        self.out = new_work_dir(spark, "retirement_risk")
        self._model = None

    def _save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.out}/{name}")
        return self.spark.read.parquet(f"{self.out}/{name}")

    @cached_property
    def base(self) -> DataFrame:
        return self._save(self.c.feature_base(), "feature_base")

    @cached_property
    def features(self) -> DataFrame:
        return self._save(risk.with_age_bin(self.base, AS_OF_YEAR), "set_retirement_features")

    @cached_property
    def labels(self) -> DataFrame:
        t = self.c.t
        labels = risk.retirement_labels(t.brick_sets, t.set_retirements, LABEL_CUTOFF, LABEL_HORIZON_MONTHS)
        return self._save(labels, "retirement_labels")

    @cached_property
    def split(self) -> DataFrame:
        return self._save(risk.stratified_split(self.features, self.labels), "split")

    def train_rows(self) -> DataFrame:
        return risk.training_frame(self.features, self.split).where(F.col("split") == "train")

    def test_rows(self) -> DataFrame:
        return risk.training_frame(self.features, self.split).where(F.col("split") == "test")

    def model(self):
        """The saved pipeline, fitted on the train split only unless one was given."""
        if self._model is None and self.model_path:
            self._model = PipelineModel.load(self.model_path)
        if self._model is None:
            # The optimiser passes over the training rows once per iteration; keep them in memory
            # for the fit only.
            train = self.train_rows().persist()
            try:
                fitted = risk.risk_pipeline(self.with_flag, algorithm=self.algorithm).fit(train)
            finally:
                train.unpersist()
            fitted.write().overwrite().save(f"{self.out}/model")
            params = self.spark.createDataFrame(
                [("algorithm", self.algorithm), ("with_flag", str(self.with_flag)), ("label_cutoff", str(LABEL_CUTOFF)),
                 ("horizon_months", str(LABEL_HORIZON_MONTHS)), ("split_seed", str(risk.SPLIT_SEED))],
                "param string, value string",
            )
            params.write.mode("overwrite").parquet(f"{self.out}/run_params")
            self._model = PipelineModel.load(f"{self.out}/model")
        return self._model

    def scored_test(self) -> DataFrame:
        return risk.score(self.model(), self.test_rows())

    def scored_live(self) -> DataFrame:
        """Every live set at the score date, with features binned at that year, scored and written."""
        live = risk.live_sets(self.base, self.c.t.set_retirements, SCORE_DATE)
        scored = risk.score(self.model(), live).select("set_num", risk.FLAG_FEATURE, "risk")
        return self._save(scored, "scored")


def retirement_label_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = new_work_dir(spark, "retirement_labels")
    risk.retirement_labels(t.brick_sets, t.set_retirements, LABEL_CUTOFF, LABEL_HORIZON_MONTHS).write.mode(
        "overwrite").parquet(out)
    return spark.read.parquet(out)


def retirement_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "set_retirement_features")
    Catalog(spark, tables_dir).features(AS_OF_YEAR).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    t = c.t
    labels = risk.retirement_labels(t.brick_sets, t.set_retirements, LABEL_CUTOFF, LABEL_HORIZON_MONTHS)
    return risk.stratified_split(c.features(AS_OF_YEAR), labels)


def retirement_risk_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = RiskRun(spark, tables_dir)
    metrics_df = risk.training_metrics(run.split, run.scored_test())
    metrics_df.write.mode("overwrite").parquet(f"{run.out}/run_metrics")
    return spark.read.parquet(f"{run.out}/run_metrics")


def retirement_risk_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = RiskRun(spark, tables_dir)
    scored = run.scored_test()
    return risk.confusion_by_stratum(scored).join(risk.auc_by_stratum(scored), "stratum", "left")


def risk_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = RiskRun(spark, tables_dir)
    return risk.feature_importance(run.model(), run.train_rows(), run.with_flag)


def retirement_risk_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    return RiskRun(spark, tables_dir, model_path=model_path).scored_live()


def risk_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test sets' risks as probabilities that match how many of them retired.

    The calibration is saved beside the model, and the live sets' calibrated risks in a table of their own.
    """
    run = RiskRun(spark, tables_dir)
    scored = run._save(run.scored_test().select("set_num", risk.FLAG_FEATURE, "label", "risk"), "scored_test")
    steps = run._save(calibration.fit_calibration(scored, risk.FLAG_FEATURE), "calibration")
    run._save(calibration.calibrated(run.scored_live(), steps, risk.FLAG_FEATURE), "calibrated_live")
    return calibration.calibrated(scored, steps, risk.FLAG_FEATURE).select("set_num", risk.FLAG_FEATURE, "label", "risk", "calibrated_risk")


def top_at_risk(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    return risk.top_at_risk(RiskRun(spark, tables_dir, model_path=model_path).scored_live(), 20)


def licensed_uplift(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Uplift applied to a model trained without the licence flag."""
    run = RiskRun(spark, tables_dir, with_flag=False, model_path=model_path)
    return risk.licensed_uplift(run.scored_live(), UPLIFT_FACTOR)


def retirement_risk_report(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    run = RiskRun(spark, tables_dir, model_path=model_path)
    report = risk.risk_report(run.scored_live(), explore.segment_flags(run.base))
    report.write.mode("overwrite").parquet(f"{run.out}/risk_report")
    return spark.read.parquet(f"{run.out}/risk_report")


def retirement_hazard_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much faster licensed sets retire, with complexity, figures and transparent parts held equal."""
    run = RiskRun(spark, tables_dir)
    released = run.base.where(F.col("year") <= SCORE_DATE.year)
    rows = run._save(risk.lifetimes(released, run.c.t.set_retirements, SCORE_DATE), "lifetimes")
    covariates = (risk.FLAG_FEATURE, *risk.NUMERIC_FEATURES)
    ratios = cox.hazard_ratios(cox.fit_cox(rows.withColumn(risk.FLAG_FEATURE, F.col(risk.FLAG_FEATURE).cast("int")), covariates), covariates)
    return spark.createDataFrame(ratios, "covariate string, hazard_ratio double, ci_low double, ci_high double, n_sets long, n_retired long")


# The backtest fits at the first date and scores the later ones with the same model.
BACKTEST_FIT = dt.date(2021, 12, 31)
BACKTEST_DATES = (dt.date(2023, 6, 30), dt.date(2024, 12, 31))


def retirement_risk_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a model fitted at an earlier date still tells which sets retire later."""
    run = RiskRun(spark, tables_dir)
    retirements = run.c.t.set_retirements
    past = run._save(risk.labelled_live_sets(run.base, retirements, BACKTEST_FIT, LABEL_HORIZON_MONTHS), "backtest_rows")
    risk.risk_pipeline().fit(past).write().save(f"{run.out}/backtest_model")
    model = PipelineModel.load(f"{run.out}/backtest_model")
    return reduce(DataFrame.unionByName, [
        risk.backtest_summary(risk.score(model, risk.labelled_live_sets(run.base, retirements, day, LABEL_HORIZON_MONTHS)), day)
        for day in BACKTEST_DATES])


def retirement_risk_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model for each segment of sets, compared with one model for all on the segment's test sets."""
    run = RiskRun(spark, tables_dir)
    segment = ["collector", "transparent_heavy"]
    flags = explore.segment_flags(run.base).select("set_num", *segment)
    rows = run._save(risk.training_frame(run.features, run.split).join(flags, "set_num"), "segment_rows")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    own = []
    # At most four segments; one with a single label in training has nothing to learn.
    for s in train.groupBy(*segment).agg(F.countDistinct("label").alias("n")).where("n = 2").collect():
        here = (F.col("collector") == s.collector) & (F.col("transparent_heavy") == s.transparent_heavy)
        path = f"{run.out}/model_collector={s.collector}_transparent={s.transparent_heavy}"
        risk.risk_pipeline().fit(train.where(here)).write().save(path)
        own.append(risk.auc(risk.score(PipelineModel.load(path), test.where(here)), *segment))
    pooled = risk.auc(risk.score(run.model(), test), *segment).withColumnRenamed("auc", "auc_pooled")
    counts = rows.groupBy(*segment).agg(F.count(F.lit(1)).alias("n_sets"), F.sum("label").alias("n_retired"))
    rated = reduce(DataFrame.unionByName, own, pooled.select(*segment, F.col("auc_pooled").alias("auc")).limit(0))
    return counts.join(rated.withColumnRenamed("auc", "auc_own"), segment, "left").join(pooled, segment, "left")


def risk_platform_build(spark: SparkSession, tables_dir: str, schema: str = "retirement_risk") -> DataFrame:
    """Catalog, certified views, risk features, labels, scores and report in one named schema.

    A further run into the same schema replaces every object. Returns the objects with their rows.
    """
    publish_semantic_layer(spark, typed_tables_from_folder(spark, tables_dir), schema=schema)
    run = RiskRun(spark, tables_dir)
    scores = run.scored_live()
    risk.training_metrics(run.split, run.scored_test()).write.parquet(f"{run.out}/run_metrics")
    results = {"set_retirement_features": run.features, "retirement_labels": run.labels, "retirement_scores": scores,
               "retirement_report": risk.risk_report(scores, explore.segment_flags(run.base))}
    for name, df in results.items():
        semantic_layer.overwrite_table(spark, df, f"`{schema}`.`{name}`", None, {})
    names = [*CATALOG_TABLES, *results, *semantic_layer.METRIC_TABLES]
    kinds = semantic_layer.list_objects(spark, schema).select("object_name", "object_type")
    rows = semantic_layer.row_counts(spark, schema, names).withColumnsRenamed({"table_name": "object_name", "row_count": "n_rows"})
    return kinds.join(rows, "object_name")


def lifetime_by_licence(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    flags = c.flags().join(c.t.brick_sets.select("set_num", "year"), "set_num")
    return risk.lifetime_by_licence(flags, c.t.set_retirements)


def _survival_base(c: Catalog, segment_rows: DataFrame) -> DataFrame:
    years = c.t.brick_sets.where(F.col("year").isNotNull() & (F.col("year") <= SCORE_DATE.year)).select("set_num", "year")
    return segment_rows.join(years, "set_num")


def survival_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    base = _survival_base(c, c.flags().select("set_num", "ip_dependent"))
    return risk.kaplan_meier(risk.lifetimes(base, c.t.set_retirements, SCORE_DATE), "ip_dependent")


def survival_by_set_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    base = _survival_base(c, c.segments().select("set_num", "collector", "transparent_heavy"))
    return risk.kaplan_meier(risk.lifetimes(base, c.t.set_retirements, SCORE_DATE), "collector", "transparent_heavy")


# Incremental upserts and streams


def price_index_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all observations into a fresh current-price table and read it back."""
    observations = Tables(spark, tables_dir).set_prices
    store = PriceStore(spark, new_work_dir(spark, "price_index"), expected=observations)
    store.apply(observations)
    return store.current()


def price_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "price_stream")
    store = increments.price_stream_upsert(
        spark, table_path(tables_dir, "set_prices"), f"{root}/store", f"{root}/checkpoint")
    return store.current()


def feed_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "feed_stream")
    store = increments.feed_stream_merge(
        spark, table_path(tables_dir, "inventory_feed"), Tables(spark, tables_dir).inventory_parts,
        f"{root}/store", f"{root}/checkpoint")
    return store.current()


def recording_stream_redact(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "recording_stream")
    out = increments.recording_stream_redact(
        spark, table_path(tables_dir, "recording_events"), f"{root}/events", f"{root}/checkpoint")
    return spark.read.parquet(out)


# Loading and publishing the catalog


def typed_tables_from_folder(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The eight catalog tables from Parquet, matched by column name and cast to the fixed schemas."""
    t = Tables(spark, tables_dir)
    return {n: landing.typed_projection(t.get(n), landing.SCHEMAS[n]) for n in CATALOG_TABLES}


def typed_tables_from_csv(spark: SparkSession, landing_dir: str, compressed: bool = False,
                          multi_line: bool = True) -> dict[str, DataFrame]:
    """The eight catalog tables from landed CSV files (`<name>.csv` or `<name>.csv.gz`).

    Turn `multi_line` off for large plain files known to hold no line breaks
    within values; Spark can then split them among tasks.
    """
    return {
        n: landing.load_catalog_table(
            landing.read_landed_csv(spark, landing.landed_file(landing_dir, n, compressed), multi_line), n)
        for n in CATALOG_TABLES
    }


def schema_for(spark: SparkSession, job: str, schema: str | None = None) -> str:
    """The named schema, created if absent; without a name, a fresh one for this run.

    A job that publishes into the same schema again replaces its objects. New
    schemas are located under the shared folder.
    """
    root = new_work_dir(spark, job)
    name = schema or "kitbase_" + root.rsplit("/", 1)[-1][:16]
    semantic_layer.create_schema(spark, name, f"{root}/{name}.db")
    return name


def catalog_load_from(spark: SparkSession, typed: dict[str, DataFrame], licensed_ids=LICENSED_ROOT_IDS,
                      schema: str | None = None, partitions: int | None = None) -> DataFrame:
    """Overwrite the eight tables of `schema` (fresh when None) and report each table's row count.

    gzip landing files cannot be split (one task per file); `partitions`
    spreads the typed rows before they are written.
    """
    schema = schema_for(spark, "catalog_load", schema)
    semantic_layer.load_catalog(spark, schema, typed, licensed_ids, partitions)
    return semantic_layer.row_counts(spark, schema)


def catalog_load(spark: SparkSession, tables_dir: str, schema: str | None = None) -> DataFrame:
    return catalog_load_from(spark, typed_tables_from_folder(spark, tables_dir), schema=schema)


def publish_semantic_layer(spark: SparkSession, typed: dict[str, DataFrame], licensed_ids=LICENSED_ROOT_IDS,
                           schema: str | None = None) -> str:
    """Load, flag and document the catalog, publish the certified views, and return the schema name."""
    schema = schema_for(spark, "semantic_layer", schema)
    semantic_layer.load_catalog(spark, schema, typed, licensed_ids)
    semantic_layer.publish_metric_views(spark, schema)
    return schema


def semantic_layer_publish(spark: SparkSession, tables_dir: str, schema: str | None = None) -> DataFrame:
    schema = publish_semantic_layer(spark, typed_tables_from_folder(spark, tables_dir), schema=schema)
    return semantic_layer.list_objects(spark, schema)


def catalog_silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the silver tables with their rejects; return per-table bronze, silver and rejected row counts.

    Each table is written once, its rejects in a partition of their own.
    """
    t = Tables(spark, tables_dir)
    out = new_work_dir(spark, "catalog_silver")

    def store(name: str, judged: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        judged.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(path)
        return spark.read.schema(judged.schema).parquet(path)

    judged = silver.bronze_to_silver({n: t.get(n) for n in CATALOG_TABLES}, store)
    copies, kept = F.col("copies"), F.col("reason").isNull()
    counts = [t.get(n).select(F.lit(n).alias("table_name"), F.lit(1).alias("bronze"), F.lit(0).alias("silver"),
                              F.lit(0).alias("rejected")) for n in CATALOG_TABLES]
    counts += [df.select(F.lit(n).alias("table_name"), F.lit(0).alias("bronze"), F.when(kept, copies).otherwise(0).alias("silver"),
                         F.when(kept, 0).otherwise(copies).alias("rejected")) for n, df in judged.items()]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("bronze").alias("bronze_rows"), F.sum("silver").alias("silver_rows"), F.sum("rejected").alias("rejected_rows"))
