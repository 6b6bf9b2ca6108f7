"""Users API ingest: landed responses to ``usuarios`` and ``empresas``.

Each landed response carries a JSON body ``{"users": [...], ...}``. The job

1. parses every body once, with an explicit schema, into a compact array of
   the fields it needs plus the constraint problems of each element
   (missing keys, null id, null company) - a narrow step, no shuffle;
2. rejects a response whole when its status is not 200, its body is not a
   JSON object, or any element has a problem, and writes it to a quarantine
   table;
3. upserts ``usuarios`` by user id, keeping for each id the element that is
   last by (``fetched_at``, ``response_id``, position) - an aggregate that
   combines map-side, so a user fetched in a third of all responses is
   reduced before the shuffle, and that gives the same table whatever order
   responses land in. Stored and new rows go through the same aggregate, and
   the result is written by as many tasks as its size needs;
4. appends one ``empresas`` row per accepted element, numbered densely in
   that same order after the largest existing id;
5. publishes both tables only once everything is staged.

Rows of ``user_responses`` with the same ``response_id`` are copies of one
landing and count once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import utc_date
from ledgerline.functions.text import contains_any, full_name
from ledgerline.operators.compute import evaluate_once
from ledgerline.operators.dedupe import latest_per_key
from ledgerline.operators.metrics import mean_rounded, share, stack_metrics
from ledgerline.operators.sequence import preceding_weight
from ledgerline.session import cut_lineage, new_run_dir
from ledgerline.sinks.store import TableStore, new_part, of_load
from ledgerline.sources.json_envelope import has_key, parse_envelope, parse_object
from ledgerline.sources.tables import read_table

# Keys every user element must carry, and the keys of a non-null company.
USER_KEYS = ["id", "firstName", "lastName", "email", "age", "gender", "phone", "company"]
COMPANY_KEYS = ["name", "title", "department"]
# Order in which elements are applied: the last one wins.
RESPONSE_ORDER = ["fetched_at", "response_id"]
ELEMENT_ORDER = [*RESPONSE_ORDER, "position"]

# Department keywords of the IT segment, matched as lower-case substrings.
IT_KEYWORDS = ["tech", "it", "engineering"]
INDICATOR_NAMES = ["percentual_ti_menos_40", "media_idade", "total_departamentos_unicos",
                   "percentual_mulheres"]

USERS = "usuarios"
COMPANIES = "empresas"
INDICATORS = "indicadores"
QUARANTINE = "respostas_rejeitadas"

MONTHLY_INDICATORS = "indicadores_mensais"

USER_VALUES = ["nome", "email", "idade", "genero", "telefone"]
USER_COLUMNS = ["id", *USER_VALUES]
COMPANY_COLUMNS = ["id", "usuario_id", "nome_empresa", "cargo", "departamento"]

USERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("nome", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("idade", T.LongType()),
    T.StructField("genero", T.StringType()), T.StructField("telefone", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("response_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
])
COMPANIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("usuario_id", T.LongType()),
    T.StructField("nome_empresa", T.StringType()), T.StructField("cargo", T.StringType()),
    T.StructField("departamento", T.StringType()), T.StructField("response_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
])
INDICATORS_SCHEMA = T.StructType([
    T.StructField("nm_indicador", T.StringType()), T.StructField("vlr_indicador", T.DoubleType()),
])
MONTHLY_SCHEMA = T.StructType([T.StructField("month", T.DateType()), *INDICATORS_SCHEMA])


def load_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_responses")


# -- parsing and checks (narrow) ---------------------------------------------------

def _element_problems(e: Column, company: Column) -> Column:
    """Problems of one user element (a map of key to JSON text) whose
    company object is already parsed into ``company``."""
    missing_user = F.transform(
        F.filter(F.array(*[F.lit(k) for k in USER_KEYS]), lambda k: ~F.coalesce(F.map_contains_key(e, k), F.lit(False))),
        lambda k: F.concat(F.lit("missing_key:"), k))
    missing_company = F.transform(
        F.filter(F.array(*[F.lit(k) for k in COMPANY_KEYS]), lambda k: ~F.map_contains_key(company, k)),
        lambda k: F.concat(F.lit("missing_key:company."), k))
    empty = F.array().cast("array<string>")
    return F.concat(
        missing_user,
        F.when(company.isNotNull(), missing_company).otherwise(empty),
        F.when(has_key(e, "id") & e["id"].try_cast("bigint").isNull(), F.array(F.lit("null_id"))).otherwise(empty),
        F.when(has_key(e, "company") & company.isNull(), F.array(F.lit("null_company")))
        .otherwise(empty),
    )


def _element(pair: Column, i: Column) -> Column:
    e, company = pair["e"], pair["company"]
    return F.struct(
        i.cast("int").alias("position"),
        e["id"].try_cast("bigint").alias("id"),
        e["firstName"].alias("firstName"),
        e["lastName"].alias("lastName"),
        e["email"].alias("email"),
        e["age"].try_cast("bigint").alias("age"),
        e["gender"].alias("gender"),
        e["phone"].alias("phone"),
        company["name"].alias("company_name"),
        company["title"].alias("company_title"),
        company["department"].alias("company_department"),
        _element_problems(e, company).alias("problems"),
    )


def checked_responses(responses: DataFrame) -> DataFrame:
    """One row per landed row: the parsed elements with their problems, the
    rejection reasons of the response and whether it is accepted.

    Columns: response_id, fetched_at, endpoint, status_code, is_object,
    users (array of element structs, null without a users array), reasons
    (sorted distinct codes), accepted.
    """
    parsed = parse_envelope(
        responses.select("response_id", "fetched_at", "endpoint", "status_code", "body"),
        "body", "users", "env")
    records = F.col("env.records")
    # Parse each element's company object once; lambdas get no common
    # subexpression elimination, so every lookup would parse it again.
    with_company = F.transform(records, lambda e: F.struct(e.alias("e"),
                                                           parse_object(e["company"]).alias("company")))
    users = F.transform(with_company, _element)
    empty = F.array().cast("array<string>")
    element_codes = F.flatten(F.transform(F.col("users"), lambda u: F.concat(
        F.when(F.exists(u["problems"], lambda p: p.startswith("missing_key")),
               F.array(F.lit("missing_key"))).otherwise(empty),
        F.when(F.array_contains(u["problems"], "null_id"), F.array(F.lit("null_id"))).otherwise(empty),
        F.when(F.array_contains(u["problems"], "null_company"), F.array(F.lit("null_company")))
        .otherwise(empty))))
    reasons = F.array_sort(F.array_distinct(F.concat(
        F.when(F.col("status_code") != 200, F.array(F.lit("bad_status"))).otherwise(empty),
        F.when(~F.col("is_object"), F.array(F.lit("unparseable"))).otherwise(empty),
        F.coalesce(element_codes, empty))))
    checked = evaluate_once(parsed.select(
        "response_id", "fetched_at", "endpoint", "status_code",
        F.col("env.is_object").alias("is_object"),
        users.alias("users"),
    ).withColumn("reasons", reasons))
    return checked.withColumn("accepted", F.size("reasons") == 0)


def once_per_response(checked: DataFrame) -> DataFrame:
    """Copies of one landing (same response_id) count once.

    Copies are identical rows, so a plain ``distinct`` over the parsed rows
    removes them: a hash aggregation with no buffers, combined map-side,
    rather than a sort-based keep-first per id.
    """
    return checked.distinct()


def elements(checked: DataFrame, accepted_only: bool = True) -> DataFrame:
    """One row per user element: response_id, fetched_at and the element's fields."""
    base = checked.where(F.col("accepted")) if accepted_only else \
        checked.where((F.col("status_code") == 200) & F.col("is_object") & F.col("users").isNotNull())
    return base.select("response_id", "fetched_at", F.explode("users").alias("u")) \
        .select("response_id", "fetched_at", "u.*")


def user_rows(elems: DataFrame) -> DataFrame:
    """Elements as ``usuarios`` rows, keeping their order columns."""
    return elems.select(
        "id", full_name(F.col("firstName"), F.col("lastName")).alias("nome"), "email",
        F.col("age").alias("idade"), F.col("gender").alias("genero"), F.col("phone").alias("telefone"),
        "fetched_at", "response_id", "position")


def latest_users(rows: DataFrame) -> DataFrame:
    """One row per user id: the last by fetched_at, response_id, position."""
    return latest_per_key(rows, ["id"], ELEMENT_ORDER)


def company_rows(checked_once: DataFrame, first_id: int = 1,
                 order: Sequence[str] = RESPONSE_ORDER) -> DataFrame:
    """One ``empresas`` row per element of each accepted response, numbered
    ``first_id, first_id + 1, ...`` by ``order`` of the responses, then position.

    Each response's offset is the number of elements of all responses before
    it (a prefix sum over one small row per response); an element's id is
    that offset plus its position.
    """
    accepted = checked_once.where(F.col("accepted"))
    per_response = accepted.select("response_id", "fetched_at",
                                   F.coalesce(F.array_size("users"), F.lit(0)).cast("bigint").alias("n"))
    offsets = preceding_weight(per_response, order, "n", "offset")
    elems = elements(checked_once)
    return elems.join(offsets.select("response_id", "offset"), "response_id").select(
        (F.lit(first_id).cast("bigint") + F.col("offset") + F.col("position")).alias("id"),
        F.col("id").alias("usuario_id"),
        F.col("company_name").alias("nome_empresa"),
        F.col("company_title").alias("cargo"),
        F.col("company_department").alias("departamento"),
        "response_id", "position")


# -- the ingest job --------------------------------------------------------------

def ingest(spark: SparkSession, responses: DataFrame, store: TableStore,
           load_id: str | None = None) -> None:
    """Load ``responses`` into the store's ``usuarios`` and ``empresas``.

    Creates both tables if absent, quarantines rejected responses, upserts
    users by id, appends company rows after the largest existing id, and
    publishes the two tables only after both are staged. A single writer
    is assumed; the two publishes are not one atomic step.
    """
    # Parse every body once; the three outputs read the checkpoint.
    load_checked(store, cut_lineage(once_per_response(checked_responses(responses))), load_id or uuid.uuid4().hex)


def load_checked(store: TableStore, checked_once: DataFrame, load_id: str,
                 order: Sequence[str] = RESPONSE_ORDER) -> None:
    """The load of :func:`ingest` from responses that are parsed already;
    companies are numbered by ``order`` of their responses."""
    store.ensure(USERS, USERS_SCHEMA)
    store.ensure(COMPANIES, COMPANIES_SCHEMA)
    store.append(QUARANTINE, rejected(checked_once), load_id)
    merged = latest_users(store.read(USERS).unionByName(user_rows(elements(checked_once))))
    staged_users = store.stage(USERS, merged.hint("rebalance"))
    append_companies(store, checked_once, load_id, order)
    store.publish(USERS, [staged_users], USERS_SCHEMA)


def append_companies(store: TableStore, checked_once: DataFrame, load_id: str,
                     order: Sequence[str] = RESPONSE_ORDER) -> None:
    """Write the accepted elements of ``checked_once`` as the companies of load
    ``load_id``, numbered after the largest id of all other loads, and publish.

    The largest id of each part is kept in the manifest, so a load never
    scans earlier parts; a re-run of one load numbers it as before.
    """
    m = store.manifest(COMPANIES)
    max_ids = dict((m.get("meta") or {}).get("max_id", {}))
    others = [p for p in m["parts"] if not of_load(p, load_id)]
    part = new_part(load_id)
    last_id = max([int(max_ids[p]) for p in others if p in max_ids] or [0])
    store.stage(COMPANIES, company_rows(checked_once, last_id + 1, order), part)
    written = store.spark.read.schema(COMPANIES_SCHEMA).parquet(f"{store.root}/{COMPANIES}/{part}")
    max_ids = {p: max_ids[p] for p in others if p in max_ids}
    max_ids[part] = written.agg(F.max("id")).first()[0] or last_id
    store.publish(COMPANIES, others + [part], COMPANIES_SCHEMA, {"max_id": max_ids})


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("accepted")).select(
        "response_id", "fetched_at", "endpoint", "status_code", "reasons")


# -- indicators ------------------------------------------------------------------

def indicators(users: DataFrame, companies: DataFrame) -> DataFrame:
    """The four indicators as (nm_indicador, vlr_indicador) rows.

    The IT share is over users joined to their company rows; company rows
    are first counted per user, so the join sees one row per user.
    """
    it_rows = companies.where(contains_any(F.col("departamento"), IT_KEYWORDS)) \
        .groupBy("usuario_id").agg(F.count(F.lit(1)).alias("k"))
    joined = users.select("id", "idade").join(it_rows, F.col("id") == F.col("usuario_id"))
    it_share = joined.agg(
        F.round(F.try_divide(F.sum(F.when(F.col("idade") < 40, F.col("k")).otherwise(0)).cast("double"),
                             F.sum("k").cast("double")) * F.lit(100.0), 2)
        .alias("percentual_ti_menos_40"))
    per_user = users.agg(
        mean_rounded(F.col("idade")).alias("media_idade"),
        share(F.lower(F.col("genero")) == "female").alias("percentual_mulheres"))
    departments = companies.agg(F.count_distinct("departamento").cast("double")
                                .alias("total_departamentos_unicos"))
    return stack_metrics(it_share, ["percentual_ti_menos_40"]) \
        .unionByName(stack_metrics(per_user, ["media_idade", "percentual_mulheres"])) \
        .unionByName(stack_metrics(departments, ["total_departamentos_unicos"]))


def refresh_indicators(store: TableStore) -> DataFrame:
    """Recompute the indicators from the stored tables and replace all rows
    of the indicators table."""
    store.ensure(INDICATORS, INDICATORS_SCHEMA)
    store.replace(INDICATORS, indicators(store.read(USERS), store.read(COMPANIES)))
    return store.read(INDICATORS).orderBy("nm_indicador")


# -- history ---------------------------------------------------------------------

def user_versions(rows: DataFrame) -> DataFrame:
    """Every version of each user with the time it was valid, from
    ``usuarios`` rows with their order columns.

    Elements are first compared within a user and day, so a user fetched
    very often is spread over many tasks; per user, only elements that changed
    something that day and each day's first element are put in order.
    """
    values = F.struct(*USER_VALUES)
    in_day = Window.partitionBy("id", "_day").orderBy(*ELEMENT_ORDER)
    kept = rows.withColumn("_day", utc_date(F.col("fetched_at"))).withColumn("_values", values) \
        .withColumn("_before", F.lag("_values").over(in_day)) \
        .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_values")))
    # What is left out equals the element before it, so neighbours still tell changes.
    of_user = Window.partitionBy("id").orderBy(*ELEMENT_ORDER)
    starts = kept.withColumn("_before", F.lag("_values").over(of_user)) \
        .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_values")))
    return starts.select(
        "id", F.row_number().over(of_user).cast("bigint").alias("version"), *USER_VALUES,
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(of_user).alias("valid_to"))


# -- queries over a folder of landed tables ------------------------------------

def parse_user_responses(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per user element of every status-200 JSON body with a
    users array, with response and position; missing keys give nulls."""
    checked = once_per_response(checked_responses(load_responses(spark, root)))
    return elements(checked, accepted_only=False).select(
        "response_id", "fetched_at", "position", "id", "firstName", "lastName", "email", "age",
        "gender", "phone", "company_name", "company_title", "company_department")


def user_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per element and constraint problem."""
    checked = once_per_response(checked_responses(load_responses(spark, root)))
    return elements(checked, accepted_only=False) \
        .select("response_id", "position", F.col("id").alias("user_id"),
                F.explode("problems").alias("problem"))


def rejected_user_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses the load rejects whole, with their reasons; written to the
    quarantine table and read back."""
    store = TableStore(spark, new_run_dir(spark, "rejected_user_responses"))
    checked = once_per_response(checked_responses(load_responses(spark, root)))
    store.append(QUARANTINE, rejected(checked), "all")
    return store.read(QUARANTINE)


def response_user_counts(spark: SparkSession, root: str) -> DataFrame:
    checked = once_per_response(checked_responses(load_responses(spark, root)))
    users = F.when(F.col("is_object"), F.coalesce(F.array_size("users"), F.lit(0))).cast("bigint")
    return checked.select("response_id", "fetched_at", "status_code", users.alias("users"))


def _ingested_store(spark: SparkSession, root: str, job: str, folder: str | None = None) -> TableStore:
    """Load the landed responses into the caller's store, or a fresh one."""
    store = TableStore(spark, folder or new_run_dir(spark, job))
    ingest(spark, load_responses(spark, root), store)
    return store


def ingest_users(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the ingest job into folder ``store``, adding to the tables there,
    or into a fresh one; return ``usuarios``."""
    return _ingested_store(spark, root, "ingest_users", store).read(USERS).select(*USER_COLUMNS)


def ingest_companies(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Like :func:`ingest_users`; return ``empresas``."""
    return _ingested_store(spark, root, "ingest_companies", store).read(COMPANIES).select(*COMPANY_COLUMNS)


INCREMENTAL_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def incremental_user_upsert(spark: SparkSession, root: str,
                            cutoff: datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Load responses fetched before ``cutoff``, then merge only the newer
    ones into the same store; the result equals a full reload."""
    responses = load_responses(spark, root)
    # An aware datetime is one instant whatever the session time zone.
    ts = F.lit(cutoff)
    store = TableStore(spark, new_run_dir(spark, "incremental_user_upsert"))
    ingest(spark, responses.where(F.col("fetched_at") < ts), store, "initial")
    ingest(spark, responses.where(F.col("fetched_at") >= ts), store, "increment")
    return store.read(USERS).select(*USER_COLUMNS)


def user_indicators(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the ingest job, then replace the indicators table and return it."""
    return refresh_indicators(_ingested_store(spark, root, "user_indicators", store))


def monthly_user_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Load the responses of one calendar month (UTC) after another into the
    same tables; the four indicators as they stood after each month's load.

    Each load reads its own month only. The driver holds the list of months.
    """
    responses = load_responses(spark, root)
    store = TableStore(spark, new_run_dir(spark, "monthly_user_indicators"))
    store.ensure(MONTHLY_INDICATORS, MONTHLY_SCHEMA)
    months = responses.select(F.trunc(utc_date(F.col("fetched_at")), "month").alias("m")).distinct().collect()
    start = lambda m: F.lit(datetime(m.year, m.month, 1, tzinfo=timezone.utc))
    for month in sorted(r.m for r in months):
        following = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        landed = responses.where((F.col("fetched_at") >= start(month)) & (F.col("fetched_at") < start(following)))
        checked = cut_lineage(once_per_response(checked_responses(landed)))
        load_checked(store, checked, month.isoformat())
        # A month without any accepted response has no indicators of its own.
        if not checked.where("accepted").isEmpty():
            now = indicators(store.read(USERS), store.read(COMPANIES))
            store.append(MONTHLY_INDICATORS, now.select(F.lit(month).alias("month"), "*"), month.isoformat())
        store.remove_replaced()
    return store.read(MONTHLY_INDICATORS)


def _accepted_elements(spark: SparkSession, root: str) -> DataFrame:
    return elements(once_per_response(checked_responses(load_responses(spark, root))))


def company_reload_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Company rows per user after ingest, and their distinct departments."""
    e = _accepted_elements(spark, root)
    return e.groupBy(F.col("id").alias("usuario_id")).agg(
        F.count(F.lit(1)).alias("company_rows"),
        F.count_distinct("company_department").alias("distinct_departments"))


def department_counts(spark: SparkSession, root: str) -> DataFrame:
    """Company rows and distinct users per exact department text."""
    e = _accepted_elements(spark, root)
    return e.groupBy(F.col("company_department").alias("departamento")).agg(
        F.count(F.lit(1)).alias("company_rows"), F.count_distinct("id").alias("users"))


def changed_users(spark: SparkSession, root: str) -> DataFrame:
    """Users whose loaded tuple (nome, email, idade, genero, telefone) took two
    or more distinct values across accepted fetches. Two aggregations, each
    combined map-side: per (user, tuple), then per user."""
    rows = user_rows(_accepted_elements(spark, root))
    per_version = rows.groupBy("id", *USER_VALUES).agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    return per_version.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first_fetched_at"), F.max("last").alias("last_fetched_at"),
    ).where(F.col("versions") >= 2)


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each user's loaded values; the open ones (``valid_to``
    null) are the users table."""
    return user_versions(user_rows(_accepted_elements(spark, root)))


# The jobs of this module: each takes (spark, root) and returns a DataFrame.
JOBS = (
    "parse_user_responses",
    "user_constraint_violations",
    "rejected_user_responses",
    "response_user_counts",
    "ingest_users",
    "ingest_companies",
    "incremental_user_upsert",
    "user_indicators",
    "company_reload_fanout",
    "department_counts",
    "changed_users",
    "monthly_user_indicators",
    "user_history",
)
