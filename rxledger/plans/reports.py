"""Report views over the claims fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.numeric import exact_round_ratio, exact_round_ratio_decimal
from rxledger.operators.periods import period_change
from rxledger.operators.ranking import groups_over, top_n_dense

SPEND = "decimal(28,2)"


def spend_by_provider(fact: DataFrame, providers: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Total cost per (provider state, name, specialty) over fact x providers.

    Every fact row joins every provider row with its npi, as the report view
    defines it. The fact is first summed per npi (and ``extra_keys``), so
    the join sees one row per id instead of one per claim; summing exact
    decimals makes this identical to joining first.
    """
    per_npi = fact.groupBy("npi", *extra_keys).agg(F.sum("total_drug_cost").alias("spend"))
    joined = per_npi.join(providers.select("npi", "state", "provider_name", "specialty"), "npi")
    return joined.groupBy(*extra_keys, "state", "provider_name", "specialty").agg(
        F.sum("spend").cast(SPEND).alias("total_spend")
    )


def staged_spend(claims: DataFrame, providers: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """What the claims fact would sum to per npi (and ``extra_keys``), without building it.

    The fact drops claims that lack a drug name and holds the others once per
    provider row of their id. Claims are summed per id first, on the map side,
    so that an id on a large share of them is never gathered into one task.
    """
    named = claims.filter(F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull())
    per_npi = named.groupBy("npi", *extra_keys).agg(F.sum("total_drug_cost").alias("cost"))
    rows = providers.groupBy("npi").agg(F.count(F.lit(1)).alias("rows"))
    return per_npi.join(rows, "npi").select("npi", *extra_keys, (F.col("cost") * F.col("rows")).cast(SPEND).alias("total_drug_cost"))


def staged_totals(
    claims: DataFrame, providers: DataFrame, claim_keys: Sequence[str], provider_keys: Sequence[str] = ()
) -> DataFrame:
    """``cost``, ``claims`` and ``records`` of the claims fact per key, without building it.

    ``claim_keys`` are columns of the claims, ``provider_keys`` of the provider
    rows, each of which counts a claim of its id once. Both sides are summed per
    id before they meet, so no join sees single claims of a frequent id.
    """
    named = claims.filter(F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull())
    per_npi = named.groupBy("npi", *claim_keys).agg(
        F.sum("total_drug_cost").alias("cost"), F.sum("claim_count").alias("claims"), F.count(F.lit(1)).alias("records")
    )
    rows = providers.groupBy("npi", *provider_keys).agg(F.count(F.lit(1)).alias("rows"))
    total = lambda name, dtype: F.sum(F.col(name) * F.col("rows")).cast(dtype).alias(name)
    return per_npi.join(rows, "npi").groupBy(*claim_keys, *provider_keys).agg(
        total("cost", SPEND), total("claims", "bigint"), total("records", "bigint")
    )


def top_prescribers(fact: DataFrame, providers: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` prescribers by spend per state, dense-ranked, ties kept."""
    spend = spend_by_provider(fact, providers)
    ranked = top_n_dense(spend, ["state"], "total_spend", n, "spend_rank")
    return ranked.select("state", "provider_name", "specialty", "total_spend", "spend_rank")


def top_prescribers_by_year(fact: DataFrame, providers: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` prescribers by spend per (reporting year, state)."""
    spend = spend_by_provider(fact, providers, extra_keys=["reporting_year"])
    ranked = top_n_dense(spend, ["reporting_year", "state"], "total_spend", n, "spend_rank")
    return ranked.select("reporting_year", "state", "provider_name", "specialty", "total_spend", "spend_rank")


def rank_overflow(top: DataFrame, n: int = 10) -> DataFrame:
    """States whose top list holds more than ``n`` rows because of ties."""
    return groups_over(top, ["state"], n, "prescriber_count")


def brand_ratio(fact: DataFrame, drugs: DataFrame, group: Sequence[str] = ("specialty",)) -> DataFrame:
    """Brand and generic claim totals and brand share per ``group`` of a fact."""
    per_drug = fact.groupBy(*group, "drug_key").agg(F.sum("claim_count").alias("claims"))
    return brand_share(per_drug.join(drugs.select("drug_key", "is_generic"), "drug_key"), group)


def brand_share(totals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Brand and generic claim totals and brand share per ``group`` of sums by ``is_generic``.

    The share is ``brand / (brand + generic)`` rounded half away from zero
    to 4 places from the exact fraction; NULL when the total is 0.
    """
    claims = lambda flag: F.sum(F.when(F.col("is_generic") == flag, F.col("claims")).otherwise(F.lit(0))).cast("bigint")
    return totals.groupBy(*group).agg(claims("N").alias("brand_claims"), claims("Y").alias("generic_claims")).withColumn(
        "brand_ratio",
        exact_round_ratio(F.col("brand_claims"), F.col("brand_claims") + F.col("generic_claims"), 4),
    )


def brand_ratio_leaders(ratios: DataFrame, min_claims: int = 100, k: int = 15) -> DataFrame:
    """The ``k`` highest brand shares among groups with enough volume."""
    enough = ratios.filter((F.col("brand_claims") > min_claims) | (F.col("generic_claims") > min_claims))
    return enough.orderBy(F.col("brand_ratio").desc_nulls_last(), F.col("specialty").asc_nulls_last()).limit(k)


def yearly_claims(fact: DataFrame, drugs: DataFrame) -> DataFrame:
    """Claims per (drug name, reporting year)."""
    per_key = fact.groupBy("drug_key", "reporting_year").agg(F.sum("claim_count").alias("claims"))
    named = per_key.join(drugs.select("drug_key", "drug_name"), "drug_key")
    return named.groupBy("drug_name", "reporting_year").agg(F.sum("claims").cast("bigint").alias("total_claims"))


def yoy_volume(fact: DataFrame, drugs: DataFrame) -> DataFrame:
    """Claims of a fact per drug name and year with the change against the prior year present."""
    return yearly_change(yearly_claims(fact, drugs))


def yearly_change(yearly: DataFrame) -> DataFrame:
    """Add the change against the prior year present to ``total_claims`` per drug name and year."""
    changed = period_change(
        yearly, ["drug_name"], "reporting_year", "total_claims", "previous_year_claims", "yoy_pct_change"
    )
    return changed.select("drug_name", "reporting_year", "total_claims", "previous_year_claims", "yoy_pct_change")


def with_scaled_prior_year(claims: DataFrame, year: int, factor: float = 0.5) -> DataFrame:
    """Claims of ``year`` plus a copy labelled ``year - 1`` with the claim count
    scaled by ``factor`` and rounded half away from zero per row."""
    scaled = F.round(F.col("claim_count").cast("decimal(20,0)") * F.lit(factor).cast("decimal(10,4)"), 0).cast("bigint")
    row = lambda label, count: F.struct(F.lit(label).cast("int").alias("reporting_year"), count.alias("claim_count"))
    others = [c for c in claims.columns if c not in ("reporting_year", "claim_count")]
    return claims.filter(F.col("reporting_year") == year).select(
        *others, F.inline(F.array(row(year, F.col("claim_count")), row(year - 1, scaled)))
    )


def slice_totals(fact: DataFrame, state: str, specialty: str, year: int | None = None) -> DataFrame:
    """Total cost and claims of one (state, specialty) slice, optionally one year.

    Exact-text filters that reach the Parquet scan as pushed filters, so a
    clustered layout skips the files and row groups outside the slice.
    Returns no row when nothing matches.
    """
    cond = (F.col("state") == F.lit(state)) & (F.col("specialty") == F.lit(specialty))
    if year is not None:
        cond = cond & (F.col("reporting_year") == F.lit(year))
    return (
        fact.filter(cond)
        .groupBy("state", "specialty")
        .agg(
            F.sum("total_drug_cost").cast(SPEND).alias("total_cost"),
            F.sum("claim_count").cast("bigint").alias("total_claims"),
        )
    )


def star_detail(claims: DataFrame, providers: DataFrame, drugs: DataFrame) -> DataFrame:
    """Each fact row with the name, specialty and state of each provider row of its id, and the drug's name and flag.

    The fact holds a claim once per provider row of its id, so the claim meets
    every provider row that many times. Repeating the provider rows leaves one
    join on the id, the last step, which adaptive execution can split.
    """
    rows = providers.groupBy("npi").agg(F.count(F.lit(1)).cast("int").alias("rows"))
    repeated = providers.join(rows, "npi").select(
        "npi", "provider_name", "specialty", "state", F.explode(F.array_repeat(F.lit(0), F.col("rows"))).alias("copy")
    )
    named = claims.join(drugs.select("drug_name", "generic_name", "is_generic"), ["drug_name", "generic_name"])
    return named.join(repeated, "npi").select(
        "provider_name", "specialty", "state", "drug_name", "is_generic", "claim_count", "total_drug_cost"
    )


def provider_spend_share(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Each (state, provider name, specialty) group's share of its state's spend.

    State totals come from an aggregation joined back (one row per state), not from a window over every group of a state,
    so a large state is never gathered into one task. The share is rounded
    half away from zero to 4 places from exact cents; NULL when the state
    total is 0.
    """
    spend = spend_by_provider(fact, providers)
    totals = spend.groupBy("state").agg(F.sum("total_spend").cast(SPEND).alias("state_spend"))
    joined = spend.join(totals, spend["state"].eqNullSafe(totals["state"])).drop(totals["state"])
    cents = F.col("total_spend") * F.lit(100)
    return joined.select(
        "state", "provider_name", "specialty", "total_spend", "state_spend",
        exact_round_ratio(cents, F.col("state_spend") * F.lit(100), 4).alias("spend_share"),
    )


def specialty_cost_per_claim(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Cost, claims and cost per claim of each specialty and reporting year of the claims fact.

    Claims are summed per provider id and year before they meet the provider
    rows, each of which counts them once, as the fact does.
    """
    named = claims.filter(F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull())
    per_npi = named.groupBy("npi", "reporting_year").agg(
        F.sum("total_drug_cost").alias("cost"), F.sum("claim_count").alias("claims")
    )
    totals = per_npi.join(providers.select("npi", "specialty"), "npi").groupBy("specialty", "reporting_year").agg(
        F.sum("cost").cast(SPEND).alias("total_cost"), F.sum("claims").cast("bigint").alias("total_claims")
    )
    per_claim = exact_round_ratio_decimal(F.col("total_cost") * 100, F.col("total_claims") * 100, 2, dtype=SPEND)
    return totals.withColumn("cost_per_claim", per_claim)


def prescriber_peers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Each prescriber's yearly cost per claim against the median of the same specialty.

    ``providers`` has one row per id. The exact median holds one value per
    prescriber of a specialty and year.
    """
    named = claims.filter(F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull())
    yearly = named.groupBy("npi", "reporting_year").agg(
        F.sum("total_drug_cost").cast(SPEND).alias("total_cost"), F.sum("claim_count").cast("bigint").alias("total_claims")
    )
    own = yearly.filter("total_claims > 0").join(providers.select("npi", "specialty"), "npi").withColumn(
        "cost_per_claim", F.col("total_cost").cast("double") / F.col("total_claims")
    )
    peers = own.groupBy(F.col("specialty").alias("__specialty"), F.col("reporting_year").alias("__year")).agg(
        F.count(F.lit(1)).alias("peer_count"), F.median("cost_per_claim").alias("peer_median")
    )
    same = F.col("specialty").eqNullSafe(F.col("__specialty")) & F.col("reporting_year").eqNullSafe(F.col("__year"))
    return own.join(peers, same).select(
        "npi", "reporting_year", "specialty", "total_cost", "total_claims", "cost_per_claim", "peer_count", "peer_median",
        F.when(F.col("peer_median") != 0, F.col("cost_per_claim") / F.col("peer_median")).alias("ratio_to_median"),
    )


def generic_substitution(claims: DataFrame) -> DataFrame:
    """What brand prescriptions cost, and would have cost at the year's price of their generic.

    Prices are per 30-day fill. Rows without a positive cost and fill count
    have no price and are left out.
    """
    priced = claims.filter(
        F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull()
        & (F.col("total_drug_cost") > 0) & (F.col("total_30_day_fills") > 0)
    )
    sums = priced.groupBy("drug_name", "generic_name", "reporting_year").agg(
        F.sum("total_drug_cost").cast(SPEND).alias("brand_cost"), F.sum("total_30_day_fills").alias("brand_fills")
    )
    generic = F.col("drug_name") == F.col("generic_name")
    price = sums.filter(generic).select(
        "generic_name", "reporting_year",
        (F.col("brand_cost").cast("double") / F.col("brand_fills")).alias("generic_cost_per_fill"),
    )
    return sums.filter(~generic).join(price, ["generic_name", "reporting_year"]).select(
        "drug_name", "generic_name", "reporting_year", "brand_cost", "brand_fills", "generic_cost_per_fill",
        (F.col("brand_fills") * F.col("generic_cost_per_fill")).alias("cost_at_generic_price"),
    )


def late_restatement(claims: DataFrame, published: Column) -> DataFrame:
    """Yearly figures per drug name that claims loaded from ``published`` on have changed.

    ``claims`` carries ``loaded_at`` and ``src_file``, with each file line once.
    """
    late = F.col("loaded_at") >= published
    on_time = lambda column: F.when(~late, F.col(column))
    return (
        claims.groupBy("drug_name", "reporting_year")
        .agg(
            F.sum(on_time("claim_count")).cast("bigint").alias("published_claims"),
            F.sum("claim_count").cast("bigint").alias("restated_claims"),
            F.sum(on_time("total_drug_cost")).cast(SPEND).alias("published_cost"),
            F.sum("total_drug_cost").cast(SPEND).alias("restated_cost"),
            F.count_distinct(F.when(late, F.col("src_file"))).alias("late_files"),
        )
        .filter("late_files > 0")
    )
