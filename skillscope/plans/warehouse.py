"""Cleaning-phase jobs over a folder of collector tables.

Each job takes the session and the folder holding the raw Parquet tables and
returns a DataFrame. Jobs that publish a table write it to the shared output
store and return the table read back, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import extract, spelling, upkeep
from skillscope.operators import star as star_ops
from skillscope.operators import warehouse as wh
from skillscope.sources.store import TableStore
from skillscope.sources.tables import read_table, table_location

_OFFER_COLUMNS = [
    "job_id", "job_link", "collect_date", "job_title", "company_name", "job_category", "job_seniority",
    "salary_low", "salary_high", "salary_details",
]


def _job_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only the columns the cleaning rules read; long text sections are pruned.
    return read_table(spark, data_dir, "job_offers", _OFFER_COLUMNS)


def _offer_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_skills")


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_dictionary")


def offers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.clean_offers(_job_offers(spark, data_dir))


def described_table(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = wh.skill_dedupe(_offer_skills(spark, data_dir))
    return wh.described_skills(deduped, offers_table(spark, data_dir))


def canonical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.canonical_skills(_offer_skills(spark, data_dir), _dictionary(spark, data_dir))


def facts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.skill_facts(described_table(spark, data_dir), canonical_table(spark, data_dir))


# -- published tables ------------------------------------------------------------

def seniority_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw seniority values with ordered labels, written as the seniority table."""
    return TableStore.for_source(spark, data_dir).replace("seniority_dim", wh.seniority_dimension(_job_offers(spark, data_dir)))


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BI offer table, written in place of the previous one."""
    return TableStore.for_source(spark, data_dir).replace("offers", offers_table(spark, data_dir))


def skill_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer tags without repeats: one row per offer and tag key."""
    return wh.skill_dedupe(_offer_skills(spark, data_dir))


def described_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated tags with the clean offer's category, salary and level."""
    return described_table(spark, data_dir)


def canonical_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw tag mapped to its canonical skill, written as the tag table."""
    return TableStore.for_source(spark, data_dir).replace("skill_dim", canonical_table(spark, data_dir))


def skill_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BI skill fact table, written in place of the previous one."""
    return TableStore.for_source(spark, data_dir).replace("skill_facts", facts_table(spark, data_dir))


def skill_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.skill_category_counts(described_table(spark, data_dir))


def tag_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest category per raw tag: the list a dictionary maintainer works from."""
    return wh.tag_main_category(wh.skill_category_counts(described_table(spark, data_dir)))


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.dictionary_conflicts(_dictionary(spark, data_dir))


def dictionary_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical skills to propose for tags that the dictionary lacks, by similar spelling."""
    return spelling.dictionary_suggestions(_offer_skills(spark, data_dir), _dictionary(spark, data_dir))


def weekly_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.weekly_skill_demand(facts_table(spark, data_dir), offers_table(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.salary_quantiles(offers_table(spark, data_dir))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning phase: seniority, offer and fact tables, written once each.

    The offer table is written first and the fact table is built from the
    written copy, so the offers are not recomputed. A rerun writes new
    versions that replace the old ones for every reader.
    """
    store = TableStore.for_source(spark, data_dir)
    job_offers = _job_offers(spark, data_dir)
    seniority = store.replace("seniority_dim", wh.seniority_dimension(job_offers))
    offers = store.replace("offers", wh.clean_offers(job_offers))
    deduped = wh.skill_dedupe(_offer_skills(spark, data_dir))
    facts = store.replace(
        "skill_facts",
        wh.skill_facts(wh.described_skills(deduped, offers), canonical_table(spark, data_dir)),
    )
    counts = [("seniority_dim", seniority.count()), ("offers", offers.count()), ("skill_facts", facts.count())]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def _stored_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    """The store, with the warehouse tables built unless they stand for the same input files."""
    store = TableStore.for_source(spark, data_dir)
    inputs = [table_location(data_dir, name) for name in ("job_offers", "offer_skills", "skill_dictionary")]
    versions = lambda: [str(store.latest_version(name)) for name in ("seniority_dim", "offers", "skill_facts")]
    mark = [store.files_mark(inputs), *versions()]
    if not store.exists("warehouse_state") or store.read("warehouse_state").first()["mark"] != mark:
        warehouse_build(spark, data_dir)
        store.replace("warehouse_state", spark.createDataFrame([([mark[0], *versions()],)], "mark array<string>"))
    return store


def warehouse_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay freshly fetched offer pages into the stored warehouse; one row per offer that came from them.

    Only touched links are written, as changes over the stored tables; ``TableStore.changed``
    reads the tables as they are afterwards. The load starts from the stored version
    each time, so a rerun leaves the same tables and returns the same rows. Pages that
    cannot become offers go to ``page_rejects``.
    """
    store = _stored_warehouse(spark, data_dir)
    pages = read_table(spark, data_dir, "offer_pages")
    store.replace("page_rejects", extract.page_rejects(pages))
    parsed = extract.parsed_offer_pages(pages).checkpoint()
    new_offers = extract.offer_rows(parsed).select(*_OFFER_COLUMNS).checkpoint()
    won = upkeep.winning_offers(_job_offers(spark, data_dir), new_offers).checkpoint()
    before = store.read("offers").select("job_link").join(won.select("job_link"), "job_link", "left_semi").checkpoint()
    offers = store.change("offers", "job_link", won, won)

    levels = wh.seniority_dimension(new_offers)
    store.change("seniority_dim", "job_seniority", levels, levels)

    stored_tags = _offer_skills(spark, data_dir)
    new_tags = upkeep.numbered_tags(stored_tags, extract.skill_rows(parsed)).checkpoint()
    links = won.select("job_link").union(new_tags.select("job_link")).distinct().checkpoint()
    facts = upkeep.touched_facts(links, offers, stored_tags, new_tags, _dictionary(spark, data_dir)).checkpoint()
    store.change("skill_facts", "job_link", links, facts)

    counts = facts.groupBy("job_link").agg(F.count("*").alias("facts"))
    return won.join(before.withColumn("known", F.lit(True)), "job_link", "left").join(counts, "job_link", "left").select(
        "job_link", F.when(F.col("known"), "update").otherwise("insert").alias("change"), "collect_date", "salary_mean",
        F.coalesce("facts", F.lit(0)).cast("long").alias("facts"),
    )


# -- the star ------------------------------------------------------------------

STAR_TABLES = ("fact_skills", "dim_skills", "master_dim_job", "dim_job_seniority", "dim_categories")


def star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return star_ops.star_export(_job_offers(spark, data_dir), facts_table(spark, data_dir))


def star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five star tables and return the offer dimension."""
    store = TableStore.for_source(spark, data_dir)
    tables = star_tables(spark, data_dir)
    for name in STAR_TABLES:
        store.replace(f"star/{name}", tables[name])
    return tables["offers"]


def _read_star(store: TableStore) -> DataFrame:
    from skillscope.sources.star import STAR_SCHEMAS

    t = {name: store.read(f"star/{name}", STAR_SCHEMAS[name]) for name in STAR_TABLES}
    return star_ops.star_join(t["fact_skills"], t["dim_skills"], t["master_dim_job"], t["dim_job_seniority"],
                              t["dim_categories"])


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star, read it back with declared schemas and join it."""
    store = TableStore.for_source(spark, data_dir)
    tables = star_tables(spark, data_dir)
    for name in STAR_TABLES:
        store.replace(f"star/{name}", tables[name])
    return _read_star(store)


def long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined star as one lazy plan, for jobs that do not need the files.

    It holds the rows the star's join gives back, without numbering and
    re-joining the small dimensions: the facts meet the offer dimension on
    job_id directly.
    """
    job_offers = _job_offers(spark, data_dir)
    deduped = wh.skill_dedupe(_offer_skills(spark, data_dir))
    offers = wh.clean_offers(job_offers).select("job_link", "job_id")
    tagged = deduped.select("job_link", "job_id", "skills").join(offers.select("job_link"), "job_link", "inner")
    canonical = canonical_table(spark, data_dir).select("skills", "skill_agr")
    facts = tagged.join(canonical, "skills", "left").select("job_id", "skill_agr")
    return star_ops.long_join(facts, star_ops.offer_dimension(job_offers))


def offer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from skillscope.operators.features import category_segments

    return category_segments(offers_table(spark, data_dir), read_table(spark, data_dir, "segment_map"))



def schema_widening_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the earlier half of the offers, then append the later half with skill indicators.

    The later offers carry one TINYINT column per canonical skill they hold
    (1 or 0); the stored table gains those columns on append, and the earlier
    rows read NULL in them. Each call writes a fresh table under the store.
    """
    import uuid

    from skillscope.sources.store import append_widening

    store = TableStore.for_source(spark, data_dir)
    path = store.location(f"widened_offers/run-{uuid.uuid4().hex[:12]}")
    offers = _job_offers(spark, data_dir).select("job_id", "job_link", "collect_date", "job_title",
                                                 "salary_low", "salary_high")
    cutoff = offers.agg(F.percentile_approx("collect_date", 0.5).alias("d")).first()["d"]
    older = offers.where(F.col("collect_date") < F.lit(cutoff))
    newer = offers.where(~(F.col("collect_date") < F.lit(cutoff)) | F.col("collect_date").isNull())
    older.write.parquet(path)
    facts = facts_table(spark, data_dir).select("job_link", F.upper("skill_agr").alias("skill")).distinct()
    skills = sorted(r["skill"] for r in facts.select("skill").distinct().collect() if r["skill"])
    names: dict[str, str] = {}
    for s in skills:
        name = "has_" + "".join(ch if ch.isalnum() else "_" for ch in s.lower())
        while name in names.values():
            name += "_"
        names[s] = name
    wide = facts.groupBy("job_link").pivot("skill", skills).agg(F.lit(1))
    wide = wide.select("job_link", *[F.col(f"`{s}`").alias(names[s]) for s in skills])
    cols = sorted(set(names.values()))
    batch = newer.join(wide, "job_link", "left").fillna(0, subset=cols)
    return append_widening(spark, path, batch, cols)
