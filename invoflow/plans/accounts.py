"""Bank accounts of both sides: add/edit/remove requests replayed in arrival order, and remarks
submitted on outlet bills.

Whether an account change is accepted depends on the accounts left by the earlier changes, so
the changes are replayed per account with a prefix scan over small transition maps (see
``invoflow.operators.statescan``), which stays distributed however many changes one account gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.operators.ranking import ordinal_within
from invoflow.operators.statescan import prefix_compose
from invoflow.schemas import ACCOUNT_FIELDS, BANK_ACCOUNTS
from invoflow.session import checkpoint_dir
from invoflow.sources.lake import PublishedTables, latest_paths, publish, until_published
from invoflow.sources.tables import read_table

# Account states: 0 absent, then one state per owner. Owner codes are the states an account
# of that owner is in.
OWNERS = ["requester", "funder"]
STATES = list(range(len(OWNERS) + 1))


def _owner_code(column: str = "owner"):
    code = F.lit(None).cast("int")
    for i, owner in enumerate(OWNERS, start=1):
        code = F.when(F.col(column) == owner, F.lit(i)).otherwise(code)
    return code


def _owner_name(code):
    name = F.lit(None).cast("string")
    for i, owner in enumerate(OWNERS, start=1):
        name = F.when(code == i, F.lit(owner)).otherwise(name)
    return name


def _transition():
    """Transition map of one change, indexed by the state before it."""
    code = F.col("_owner")
    identity = F.array(*[F.lit(s) for s in STATES])
    add = F.array(*([code] + [F.lit(s) for s in STATES[1:]]))
    remove = F.transform(identity, lambda s: F.when(s == code, F.lit(0)).otherwise(s))
    return (
        F.when((F.col("op") == "add") & code.isNotNull(), add)
        .when(F.col("op") == "remove", remove)
        .otherwise(identity)
    )


def apply_account_changes(bank_accounts: DataFrame, account_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accounts after the last change, rejected changes).

    add: accepted when the account id is absent; edit and remove: accepted when an account with
    that id and owner exists. An edit replaces all six fields, nulls included.
    """
    initial = bank_accounts.select(
        "acc_id", _owner_code().alias("_initial"), F.struct(*ACCOUNT_FIELDS).alias("_initial_fields")
    )
    checkpoint_dir(account_changes.sparkSession)
    ranked = ordinal_within(account_changes.withColumn("_owner", _owner_code()), "acc_id", "change_seq", "_rank")
    changes = ranked.checkpoint()
    max_rank = changes.agg(F.max("_rank")).first()[0] or 0
    steps = changes.withColumn("_map", _transition())
    prefix = prefix_compose(steps.select("acc_id", "_rank", "_map"), "acc_id", "_rank", "_map", max_rank)

    start = F.coalesce(F.col("_initial"), F.lit(0))
    after = prefix.join(initial.select("acc_id", "_initial"), "acc_id", "left").select(
        "acc_id", "_rank", F.element_at("_map", start + 1).alias("_after")
    )
    before = after.select(
        "acc_id", (F.col("_rank") + 1).alias("_rank"), F.col("_after").alias("_before")
    )
    replay = (
        changes.join(initial.select("acc_id", "_initial"), "acc_id", "left")
        .join(before, ["acc_id", "_rank"], "left")
        .withColumn("_before", F.coalesce(F.col("_before"), F.coalesce(F.col("_initial"), F.lit(0))))
    )
    op = F.col("op")
    accepted = (
        ((op == "add") & (F.col("_before") == 0) & F.col("_owner").isNotNull())
        | (op.isin("edit", "remove") & (F.col("_before") == F.col("_owner")))
    )
    replay = replay.withColumn("_accepted", accepted)
    rejected = replay.where(~F.col("_accepted")).select(*account_changes.columns)

    writes_fields = F.col("_accepted") & op.isin("add", "edit")
    last = replay.groupBy("acc_id").agg(
        F.max("_rank").alias("_last_rank"),
        F.max_by(F.struct(*ACCOUNT_FIELDS), F.when(writes_fields, F.col("change_seq"))).alias("_fields"),
    )
    final_state = last.join(after, (last["acc_id"] == after["acc_id"]) & (last["_last_rank"] == after["_rank"]))
    final_state = final_state.select(last["acc_id"], "_after", "_fields")

    everything = initial.join(final_state, "acc_id", "full_outer")
    state = F.coalesce(F.col("_after"), F.col("_initial"))
    fields = F.coalesce(F.col("_fields"), F.col("_initial_fields"))
    accounts = everything.where(state > 0).select(
        "acc_id", _owner_name(state).alias("owner"), *[fields[c].alias(c) for c in ACCOUNT_FIELDS]
    )
    return accounts.select(*BANK_ACCOUNTS.fieldNames()), rejected


def append_remarks(outlet_remarks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid remarks ready to append, quarantined remarks).

    A remark needs its funder invoice, item and comment, each non-null and not empty (blank-only
    text counts as present); a missing image is stored as empty text.
    """
    required = ["funder_invoice_no", "item_code", "comments"]
    valid = None
    for c in required:
        present = F.col(c).isNotNull() & (F.col(c) != "")
        valid = present if valid is None else (valid & present)
    flagged = outlet_remarks.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    accepted = flagged.where("_valid").select(
        "remark_seq", *required, F.coalesce(F.col("image"), F.lit("")).alias("image"), "submitted_at"
    )
    quarantined = flagged.where(~F.col("_valid")).drop("_valid")
    return accepted, quarantined


def apply_account_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    accounts, _ = apply_account_changes(
        read_table(spark, base_dir, "bank_accounts"), read_table(spark, base_dir, "account_changes")
    )
    return accounts


def append_remarks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted, _ = append_remarks(read_table(spark, base_dir, "outlet_remarks"))
    return accepted


APPEND_REMARKS_SQL = """
SELECT remark_seq, funder_invoice_no, item_code, comments, coalesce(image, '') AS image, submitted_at
FROM outlet_remarks
WHERE funder_invoice_no IS NOT NULL AND funder_invoice_no <> '' AND item_code IS NOT NULL AND item_code <> ''
  AND comments IS NOT NULL AND comments <> ''
"""


def run_account_changes(spark: SparkSession, lake_root: str, account_changes: DataFrame, run_id: str) -> dict[str, str]:
    """Replay account changes on the published accounts; publish the new accounts and the rejections."""

    def run() -> dict[str, str]:
        paths = latest_paths(spark, lake_root)
        accounts, rejected = apply_account_changes(PublishedTables(spark, paths).table("bank_accounts"), account_changes)
        outputs = {"bank_accounts": accounts, "rejected_account_changes": rejected}
        return publish(spark, lake_root, run_id, outputs, based_on={"bank_accounts": paths["bank_accounts"]})

    return until_published(run)


def run_append_remarks(spark: SparkSession, lake_root: str, outlet_remarks: DataFrame, run_id: str) -> dict[str, str]:
    """Publish the remarks table with the valid remarks appended, and the quarantined ones.

    Remarks already in the table (same ``remark_seq``) are not appended twice.
    """
    valid, quarantined = append_remarks(outlet_remarks)

    def run() -> dict[str, str]:
        path, table = latest_paths(spark, lake_root).get("remarks"), valid
        if path is not None:
            existing = spark.read.parquet(path)
            table = existing.unionByName(valid.join(existing.select("remark_seq"), "remark_seq", "left_anti"))
        outputs = {"remarks": table, "quarantined_remarks": quarantined}
        return publish(spark, lake_root, run_id, outputs, based_on={"remarks": path})

    return until_published(run)
