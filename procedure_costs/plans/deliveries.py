"""Incremental updates to the claims and price tables from delivered claim files."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import CLAIM_KEY, NPI, SOURCE_ORDER, PRICE_KEY, STREET, ZIP
from procedure_costs.distributed.concurrency import run_concurrently
from procedure_costs.distributed.joins import (
    HotKeys,
    balanced_join,
    prefilter_by_values,
    materialize_sample,
)
from procedure_costs.distributed.scratch import materialize
from procedure_costs.operators import deliveries
from procedure_costs.plans import outputs
from procedure_costs.plans.descriptions import with_stored_descriptions
from procedure_costs.plans.outputs import JobResult, count_by_value, finish_job
from procedure_costs.sources.claim_files import (
    loaded_claims,
    parse_claim_lines,
    rejected_lines,
)
from procedure_costs.sources.inputs import read_input
from procedure_costs.sources.tables import DELETED, Table, Warehouse
from procedure_costs.sources.text_files import read_lines

_CHANGE_TYPES = ("inserted", "updated", "deleted")


def get_or_create_claims_table(
    out: Warehouse, claims_path: str, in_place: bool = False
) -> Table:
    """Return the claims table, initializing it from `claims_path` if it does not exist.

    Claims are sorted by provider once, so that a delivery reads only its providers' claims. With
    `in_place`, Parquet files with a matching schema are registered without being copied or sorted.
    """
    table = out.table(outputs.CLAIMS)
    if table.exists():
        return table
    claims = read_input(out.spark, "claims", claims_path)
    stored_claims = deliveries.to_stored_claims(claims)
    in_place = in_place and not Table(out.spark, claims_path).exists()
    if in_place and out.spark.read.parquet(claims_path).dtypes == claims.dtypes:
        table.adopt(claims_path, stored_claims.schema)
    else:
        table.replace(stored_claims, sorted_by=[NPI, SOURCE_ORDER])
    return table


def read_new_deliveries(out: Warehouse, folder: str) -> DataFrame:
    """Read the lines of unapplied CSV files in `folder`, continuing the source order of applied files.

    Applied files are never opened and do not need to remain in the folder.
    """
    applied_files = out.table(outputs.APPLIED_DELIVERIES)
    if not applied_files.exists():
        return read_lines(out.spark, folder)
    offset = applied_files.read().agg(F.max("last_src_order")).first()[0]
    return read_lines(out.spark, folder, except_files=applied_files.read()).withColumn(
        SOURCE_ORDER, F.col(SOURCE_ORDER) + offset
    )


def apply_deliveries(out: Warehouse, lines: DataFrame) -> JobResult:
    """Upsert the claims from all unapplied files in a single write, keyed by provider and code.

    Files are marked as applied last. If the job fails just before that step, the retry is
    idempotent: it reprocesses the files and finds no rows newer than the stored ones.
    """
    claims = out.table(outputs.CLAIMS)
    applied_files = out.table(outputs.APPLIED_DELIVERIES)
    if applied_files.exists():
        lines = balanced_join(
            lines, applied_files.read().select("file_name"), "file_name", "left_anti"
        )
    new_files = materialize(
        lines.groupBy("file_name").agg(F.max(SOURCE_ORDER).alias("last_src_order"))
    )
    file_count = new_files.count()
    if file_count:
        parsed = materialize(parse_claim_lines(lines))
        incoming_claims = loaded_claims(parsed)
        missing_key_claims = incoming_claims.filter(deliveries.is_missing_key())
        existing_claims = prefilter_by_values(claims.read(), NPI, incoming_claims)
        run_concurrently(
            out.spark,
            lambda: out.table(outputs.REJECTED_DELIVERY_LINES).upsert(
                rejected_lines(parsed), ["file_name"]
            ),
            lambda: out.table(outputs.KEYLESS_DELIVERIES).upsert(
                missing_key_claims, ["file_name"]
            ),
            lambda: claims.upsert(
                deliveries.get_latest_delivered_claims(
                    existing_claims, incoming_claims
                ),
                CLAIM_KEY,
            ),
        )
        applied_files.append(
            new_files.withColumn("claims_version", F.lit(claims.version()))
        )
    return finish_job("apply_deliveries", claims.read(), applied_files=file_count)


def refresh_prices(out: Warehouse, code_list: DataFrame) -> JobResult:
    """Incrementally refresh the price table from the stored claims, writing only the changed groups.

    Changes are committed together with the claims version they reflect, so each delivery is
    processed exactly once. A price table without that metadata is checked against all
    deliveries. If the claims table was overwritten, every group is recomputed.
    """
    claims = out.table(outputs.CLAIMS)
    prices = out.table(outputs.PRICES)
    metadata = prices.notes()
    stored_prices = prices.read()
    priced_version = metadata.get("claims_version", 1)
    current_version = claims.version()
    if priced_version == current_version:
        return finish_job(
            "refresh_prices", stored_prices, **dict.fromkeys(_CHANGE_TYPES, 0)
        )

    current_claims = claims.read(current_version)
    cleaning_rules = metadata.get("cleaning", {})
    upserts = claims.upserts_between(priced_version, current_version)
    if upserts is None:
        old_prices = stored_prices
        new_prices = deliveries.price_stored_claims(
            current_claims, code_list, **cleaning_rules
        )
    else:
        previous_claims = claims.read(priced_version)
        # Sample lazily: only joins that check for hot keys need it, and a small delivery's joins never do.
        get_sample = cache(
            lambda: materialize_sample(
                previous_claims.select(NPI, *PRICE_KEY).union(
                    upserts.select(NPI, *PRICE_KEY)
                )
            )
        )
        affected_groups = deliveries.find_affected_groups(
            previous_claims, upserts, lambda: HotKeys.of_sample(get_sample(), CLAIM_KEY)
        )
        candidate_prices = stored_prices
        candidate_claims = current_claims
        # The index would prune nothing for a delivery that spans many keys. It is refreshed when next needed.
        if not deliveries.exceeds_pruning_limits(upserts):
            index = prefilter_by_values(
                _refresh_practice_index(out), STREET, affected_groups
            )
            practices = materialize(index.join(affected_groups, STREET, "left_semi"))
            candidate_prices = prefilter_by_values(stored_prices, ZIP, practices)
            candidate_claims = prefilter_by_values(current_claims, NPI, practices)
        # The price table has one row per group, so it has no hot keys.
        old_prices = deliveries.filter_by_groups(
            candidate_prices, affected_groups, lambda: HotKeys({})
        )
        new_prices = deliveries.price_groups(
            candidate_claims,
            affected_groups,
            code_list,
            lambda: HotKeys.of_sample(get_sample(), [STREET]),
            **cleaning_rules
        )
    new_prices = with_stored_descriptions(out, new_prices, stored_prices.columns)
    changeset = materialize(deliveries.build_price_changeset(old_prices, new_prices))
    price_upserts = changeset.withColumn(DELETED, F.col("edit") == "deleted").drop(
        "edit"
    )
    prices.upsert(
        price_upserts, PRICE_KEY, metadata | {"claims_version": current_version}
    )
    return finish_job(
        "refresh_prices",
        prices.read(),
        **count_by_value(changeset, "edit", _CHANGE_TYPES)
    )


def _refresh_practice_index(out: Warehouse) -> DataFrame:
    """Refresh and return the index that maps streets to providers and ZIPs. Stale entries are harmless."""
    claims = out.table(outputs.CLAIMS)
    index = out.table(outputs.PRACTICES)
    indexed_version = index.notes().get("claims_version")
    metadata = {"claims_version": claims.version()}
    if indexed_version != claims.version():
        upserts = (
            claims.upserts_between(indexed_version, claims.version())
            if indexed_version
            else None
        )
        if upserts is not None:
            index.append(deliveries.build_practice_index(upserts), metadata)
        else:
            priced_version = out.table(outputs.PRICES).notes().get("claims_version", 1)
            pending_upserts = claims.upserts_between(priced_version, claims.version())
            claims_to_index = claims.read(priced_version).unionByName(
                claims.read()
                if pending_upserts is None
                else pending_upserts.drop(DELETED)
            )
            index.replace(
                deliveries.build_practice_index(claims_to_index),
                metadata,
                [STREET, NPI],
            )
    return index.read()
