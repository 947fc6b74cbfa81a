"""Jobs that ingest a customer's account feeds.

Every job that builds claims also reports rejected input: ``files`` holds each file's header validation result, and
``quarantine`` holds the malformed records.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.functions.expressions import build_map
from claimyard.operators import feed_claims, service_lines
from claimyard.operators.documents import with_fields
from claimyard.operators.feeds import CLAIM_KEY, Feed, FeedSpec, build_header_report
from claimyard.sources.keyed import KeyedTable
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.textfiles import (
    LATIN_1,
    read_lines,
    read_new_lines,
    write_json_lines,
)


def ingest_feed_folder(
    spark: SparkSession, input_dir: str, spec: FeedSpec, output_dir: str
) -> AtomicOutput:
    """Run ``ingest_feed`` on the Latin-1 files in ``input_dir``."""
    return ingest_feed(read_lines(spark, input_dir, encoding=LATIN_1), spec, output_dir)


def ingest_feed(lines: DataFrame, spec: FeedSpec, output_dir: str) -> AtomicOutput:
    """Convert feed files to validated, deduplicated claim documents. See ``add_ingested`` for the output datasets."""
    with Store(lines.sparkSession, output_dir).next() as output:
        add_ingested(output, lines, spec)
    return output


def add_ingested(output: AtomicOutput, lines: DataFrame, spec: FeedSpec) -> None:
    """Add the ``claims`` table and the ``documents`` dataset (JSON Lines) to the output."""
    claims = output.save(
        "claims",
        feed_claims.serialize_documents(
            _build_claim_documents(output, Feed(lines, spec))
        ),
    )
    output.add("documents", claims, write_json_lines)


def _build_claim_documents(output: AtomicOutput, feed: Feed) -> DataFrame:
    output.add("files", build_header_report(feed.headers))
    claims, malformed = feed.claims_and_malformed()
    output.add("quarantine", malformed)
    return feed_claims.build_claim_documents(feed, claims)


def map_feed(lines: DataFrame, spec: FeedSpec, output_dir: str) -> AtomicOutput:
    """Publish all ``records`` with their ``fields`` renamed and trimmed but otherwise unchanged.

    Malformed records keep their raw ``line`` instead of fields and are also written to ``quarantine``.
    """
    feed = Feed(lines, spec)
    is_well_formed = F.isnotnull("cells")
    fields = feed_claims.build_field_map(feed, list(spec.claim_fields))
    columns = {
        "fields": F.when(is_well_formed, fields),
        "line": F.when(~is_well_formed, F.col("line")),
    }
    with Store(lines.sparkSession, output_dir).next() as output:
        records = output.save(
            "records", feed_claims.select_claim_columns(feed.records(), columns)
        )
        output.add("quarantine", records.filter("line IS NOT NULL").drop("fields"))
    return output


def route_feed(
    lines: DataFrame, spec: FeedSpec, bills: DataFrame, output_dir: str
) -> AtomicOutput:
    """Route incoming claims by their account's status in the bill queues, so that only new ones are loaded.

    Publishes the ``routes`` table and ``documents/route=<route>`` (JSON Lines).
    """
    account = F.col("document")["patient_account"]
    account_cols = {
        "pat_acct": account,
        "document": F.map_concat("document", build_map(pat_acct=account)),
    }
    with Store(lines.sparkSession, output_dir).next() as output:
        documents = with_fields(
            _build_claim_documents(output, Feed(lines, spec)), "statement_period"
        )
        claims = feed_claims.serialize_documents(documents.withColumns(account_cols))
        routes = output.save(
            "routes", feed_claims.route_accounts(claims, bills, spec.cust_id)
        )
        output.add(
            "documents",
            routes,
            functools.partial(write_json_lines, folder_by=["route"]),
        )
    return output


def audit_feed_charges(
    lines: DataFrame, spec: FeedSpec, output_dir: str
) -> AtomicOutput:
    """Ingest claims with their service lines and validate each claim total against its lines.

    Publishes ``documents`` (one JSON line per claim), ``review`` (unbalanced claims) and per-file ``verdicts``.
    """
    feed = Feed(lines, spec)
    with Store(lines.sparkSession, output_dir).next() as output:
        services = output.save(
            "service_lines", service_lines.extract_feed_service_lines(feed)
        )
        claims = output.save("claims", _build_claim_documents(output, feed))
        claims_with_services = service_lines.append_service_lines_json(
            feed_claims.serialize_documents(claims), services
        )
        output.add("documents", claims_with_services, write_json_lines)
        validated_totals = output.save(
            "totals", service_lines.validate_feed_totals(claims, services)
        )
        output.add("review", validated_totals.filter("verdict != 'balanced'"))
        output.add(
            "verdicts", service_lines.summarize_charge_statuses(validated_totals)
        )
    return output


def get_claims_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table maintained by ``load_feed_claims``: the latest document per account and statement period."""
    return KeyedTable(Store(spark, table_dir), "claims", CLAIM_KEY)


def load_feed_folder(input_dir: str, spec: FeedSpec, table: KeyedTable) -> AtomicOutput:
    """Run ``load_feed_claims`` on the Latin-1 files in ``input_dir``, without opening files already loaded."""
    lines = read_new_lines(
        table.store.spark, input_dir, _get_loaded_files(table.store), LATIN_1
    )
    return load_feed_claims(lines, spec, table)


def load_feed_claims(
    lines: DataFrame, spec: FeedSpec, table: KeyedTable
) -> AtomicOutput:
    """Upsert claims from feed files that have not been loaded yet into the claims table.

    The changed claims and the ``files`` log are committed atomically, so an interrupted run has no effect and reruns
    are idempotent. Rejected files are revalidated on the next run, since they may have been corrected.
    """
    with table.store.next() as output:
        feed = Feed(lines, spec, skipped=_get_loaded_files(table.store))
        claims = with_fields(_build_claim_documents(output, feed), *CLAIM_KEY)
        versioned_claims = feed_claims.serialize_documents(claims).withColumn(
            "versions", F.lit(1).cast("bigint")
        )
        incoming_claims = output.save("arrived", versioned_claims)
        table.upsert(
            output, feed_claims.get_latest_versions(table.with_stored(incoming_claims))
        )
    return output


def _get_loaded_files(store: Store) -> DataFrame:
    if not store.paths("files"):
        return store.spark.sql("SELECT '' AS file_name WHERE false")
    return store.appended("files").filter("verdict = 'accepted'").select("file_name")
