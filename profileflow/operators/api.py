"""Landed API responses: classify each body, then flatten accepted profiles.

A body is accepted when it is one JSON object (surrounding white space
allowed, a byte-order mark not) whose ``results`` array is non-empty and
whose first element holds all 17 leaves the flattening reads, with a
non-null ``login.uuid``. Only ``results[0]`` counts. Explicit nulls in
other leaves pass. Rejected bodies carry the first reason that applies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.functions import jsontext as J
from profileflow.functions.once import with_computed
from profileflow.functions.profile import derive_user_id, format_address, new_uuid4
from profileflow.schemas import API_LEAVES, COMPACT_LEAVES

# Reject reasons, in the order they are tested.
BAD_JSON = "bad_json"
NO_RESULTS = "no_results"
MISSING_FIELD = "missing_field"
NULL_UUID = "null_uuid"
REJECT_REASONS = [BAD_JSON, NO_RESULTS, MISSING_FIELD, NULL_UUID]

PROFILE = "_profile"  # VARIANT column holding results[0]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response: rows with the same response_id are identical copies.

    Callers project first, so the shuffle carries only the columns a job needs.
    """
    return responses.distinct()


def leaf_column(dotted: str) -> str:
    return "_leaf_" + dotted.replace(".", "__")


def with_profile(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc`` (the body as VARIANT, NULL unless a JSON object) and ``_profile``."""
    df = with_computed(responses, {"_doc": J.parse_object(F.col(body))})
    return df.withColumn(PROFILE, F.try_variant_get(F.col("_doc"), "$.results[0]", "variant"))


def with_leaves(df: DataFrame, leaves=API_LEAVES) -> DataFrame:
    """Add one VARIANT column per leaf of ``results[0]`` (NULL when absent)."""
    doc = F.col("_doc")
    return with_computed(df, {leaf_column(d): J.leaf(doc, "results[0]." + d) for d in leaves})


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def reject_reason(leaves=API_LEAVES, check_uuid: bool = True) -> Column:
    """First failing rule for a row built by :func:`with_profile` and :func:`with_leaves`."""
    missing = _any([F.col(leaf_column(d)).isNull() for d in leaves])
    reason = (
        F.when(F.col("_doc").isNull(), F.lit(BAD_JSON))
        .when(F.col(PROFILE).isNull(), F.lit(NO_RESULTS))
        .when(missing, F.lit(MISSING_FIELD))
    )
    if check_uuid:
        reason = reason.when(J.is_json_null(F.col(leaf_column("login.uuid"))), F.lit(NULL_UUID))
    return reason


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every landed row with its leaves and ``reason`` (NULL when accepted).

    Copies of a response classify alike; project the needed columns and
    apply :func:`distinct_responses` to count each response once.
    """
    df = with_leaves(with_profile(responses))
    return with_computed(df, {"reason": reject_reason()})


def _text(dotted: str) -> Column:
    return J.as_text(F.col(leaf_column(dotted)))


FLAT_OUTPUT = ["id", "first_name", "last_name", "gender", "address", "post_code", "email",
               "username", "dob", "registered_date", "phone", "picture", "age"]


def flat_profile_columns() -> list[Column]:
    """The 13 flat-profile fields from the leaf columns, in producer order."""
    return [
        derive_user_id(_text("login.uuid")).alias("id"),
        _text("name.first").alias("first_name"),
        _text("name.last").alias("last_name"),
        _text("gender").alias("gender"),
        _address().alias("address"),
        _text("location.postcode").alias("post_code"),
        _text("email").alias("email"),
        _text("login.username").alias("username"),
        _text("dob.date").alias("dob"),
        _text("registered.date").alias("registered_date"),
        _text("phone").alias("phone"),
        _text("picture.medium").alias("picture"),
        J.as_int(F.col(leaf_column("dob.age"))).alias("age"),
    ]


def _address() -> Column:
    return format_address(_text("location.street.number"), _text("location.street.name"),
                          _text("location.city"), _text("location.state"),
                          _text("location.country"))


def accepted_profiles(responses: DataFrame, keep=("response_id", "run_id", "fetched_at"),
                      extra: dict[str, str] | None = None, fields=None) -> DataFrame:
    """One flat profile per accepted response, from ``results[0]`` only.

    ``fields`` limits the flat fields computed (all 13 by default) and
    ``extra`` adds leaves by name, for example ``{"country": "location.country"}``.
    Copies of a response are collapsed after this projection, so the
    shuffle carries only the requested columns. ``keep`` must hold response_id.
    """
    df = classify_responses(responses).filter(F.col("reason").isNull())
    wanted = list(fields) if fields is not None else FLAT_OUTPUT
    columns = dict(zip(FLAT_OUTPUT, flat_profile_columns()))
    computed = {name: columns[name] for name in wanted}
    computed.update({name: _text(d) for name, d in (extra or {}).items()})
    return distinct_responses(with_computed(df, computed, keep=list(keep)))


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Every rejected response with its reason."""
    df = classify_responses(responses).filter(F.col("reason").isNotNull())
    return distinct_responses(df.select("response_id", "run_id", "http_status", "reason"))


def compact_profiles(responses: DataFrame) -> DataFrame:
    """The seven-field compact profile with a fresh random UUID as id.

    Accepts a body whose ``results[0]`` holds the ten leaves the compact
    profile reads; the uuid is not consulted. The id is nondeterministic, so
    write the result before keying on it.
    """
    df = with_leaves(with_profile(responses), COMPACT_LEAVES)
    df = df.filter(reject_reason(COMPACT_LEAVES, check_uuid=False).isNull())
    compact = distinct_responses(df.select(
        "response_id",
        _text("name.first").alias("first_name"),
        _text("name.last").alias("last_name"),
        _text("gender").alias("gender"),
        _address().alias("address"),
        _text("location.postcode").alias("post_code"),
        _text("email").alias("email"),
    ))
    return compact.select("response_id", new_uuid4().alias("id"), *compact.columns[1:])


def leaf_presence(responses: DataFrame) -> DataFrame:
    """Per leaf, how many considered responses hold it present, null or absent.

    Considered: bodies that are JSON objects with a non-empty results array.
    One aggregation pass, then one row per leaf.
    """
    df = with_leaves(with_profile(responses))
    df = df.filter(F.col(PROFILE).isNotNull())
    # Per leaf a state code: 0 present, 1 JSON null, 2 absent; one row per response.
    states = [F.when(F.col(leaf_column(d)).isNull(), 2).when(
        J.is_json_null(F.col(leaf_column(d))), 1).otherwise(0).alias(f"s{i}")
        for i, d in enumerate(API_LEAVES)]
    df = distinct_responses(df.select("response_id", *states))
    aggs = []
    for i, _ in enumerate(API_LEAVES):
        x = F.col(f"s{i}")
        aggs += [F.count(F.when(x == k, 1)).alias(f"p{3 * i + k}") for k in range(3)]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(d).alias("leaf"),
                 F.coalesce(F.col(f"p{3 * i}"), F.lit(0)).cast("bigint").alias("n_present"),
                 F.coalesce(F.col(f"p{3 * i + 1}"), F.lit(0)).cast("bigint").alias("n_null"),
                 F.coalesce(F.col(f"p{3 * i + 2}"), F.lit(0)).cast("bigint").alias("n_absent"))
        for i, d in enumerate(API_LEAVES)
    ])
    return wide.select(F.inline(rows))
