"""The tables of a lake as of now: published tables with the logged changes they do not hold yet.

Change requests are only ever appended to the lake's change log, by the stream and by batch runs alike.
Each published table comes with the names of the log files it already holds, so readers open only the
others, however long the log has grown.

Beside the tables lies, per invoice and column, the sequence number of the last change that wrote it. A
change counts only for columns without a later write, so late, repeated and replayed deliveries end in the
same tables, and what another run wrote (such as the marks of not eligible invoices) stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.operators.changes import joined_unsorted, only_newer
from invoflow.operators.keys import restrict_to_invoices
from invoflow.operators.latest import without_copies
from invoflow.plans.changes import (
    BATCH_TABLES,
    DERIVE_NOTIFICATIONS_SQL,
    LINE_TABLES,
    TABLE_KEYS,
    apply_fold,
    batch_fold,
    derive_notifications,
    invoice_keys,
    notifications_against,
    rejections_against,
    requester_invoice_facts,
    with_new_ids,
    written_columns,
)
from invoflow.schemas import INVOICE_CHANGES
from invoflow.session import checkpoint_dir
from invoflow.sources.cleaning import split_invoice_changes
from invoflow.sources.lake import (
    APPLIED,
    NOTIFICATION_ID_BASE,
    PublishedTables,
    latest_paths,
    publish,
    read_if_there,
    until_published,
)
from invoflow.sources.tables import read_table

# Beside table NAME, NAME + LAST_WRITES holds the last write of each invoice and column.
LAST_WRITES = "_last_writes"
CHANGING = (*BATCH_TABLES, "notifications")


def change_log_path(root: str) -> str:
    return f"{root.rstrip('/')}/change_log"


def log_changes(root: str, invoice_changes: DataFrame) -> None:
    """Append change requests to the log; those without the key they need go to a quarantine beside it."""
    valid, quarantined = split_invoice_changes(invoice_changes)
    valid.select(*INVOICE_CHANGES.fieldNames()).write.mode("append").parquet(change_log_path(root))
    quarantined.write.mode("append").parquet(f"{root.rstrip('/')}/change_quarantine")


def log_files(spark: SparkSession, root: str) -> DataFrame:
    """Path and name of every file of the change log; nothing in the files is read."""
    if read_if_there(spark, change_log_path(root), INVOICE_CHANGES) is None:
        return spark.createDataFrame([], "path string, file string")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(change_log_path(root))
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("file"))


class CurrentLake:
    """All tables of the lake under ``root`` as of one reading of its commit record and change log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.paths = latest_paths(spark, root)
        self.files = log_files(spark, root)
        self._overwritten: list[tuple[str, DataFrame, list[str]]] = []
        self._folds: dict[str, DataFrame] = {}
        self._sides: dict[tuple[str, ...], tuple[DataFrame, DataFrame]] = {}
        each = F.explode(F.array(*map(F.lit, CHANGING))).alias("table_name")
        missing = self.files.select("path", "file", each)
        for name in CHANGING:
            if self._has(name, APPLIED):
                held = spark.read.schema("file string").parquet(self.paths[name + APPLIED])
                held = held.select("file", F.lit(name).alias("table_name"))
                missing = missing.join(held, ["file", "table_name"], "left_anti")
        self._pending: dict[str, list[str]] = {name: [] for name in CHANGING}
        for row in missing.select("table_name", "path").collect():
            self._pending[row["table_name"]].append(row["path"])

    def published_with(self, name: str, other: str) -> bool:
        """Whether the latest versions of both tables come from one run."""
        folders = [self.paths.get(n, "").rpartition("/")[0] for n in (name, other)]
        return folders[0] == folders[1] != ""

    def _has(self, name: str, suffix: str) -> bool:
        """Whether ``name + suffix`` describes the latest version of table ``name``.

        Tables loaded anew come without, so what lies beside their earlier versions does not count for them.
        """
        return self.published_with(name, name + suffix)

    def published(self, name: str) -> DataFrame:
        """Table ``name`` as it was last published, without later changes."""
        if name not in self.paths:
            raise FileNotFoundError(f"no published {name} under {self.root}")
        return PublishedTables(self.spark, self.paths).table(name)

    def pending(self, name: str) -> DataFrame:
        """Logged changes that the published table ``name`` does not hold yet, each once."""
        if not self._pending[name]:
            return self.spark.createDataFrame([], INVOICE_CHANGES)
        return self.spark.read.schema(INVOICE_CHANGES).parquet(*self._pending[name]).distinct()

    def sides(self, name: str) -> tuple[DataFrame, DataFrame]:
        """What both line tables know of the invoices with pending changes, looked up once for all uses."""
        files = tuple(sorted(self._pending[name]))
        if files not in self._sides:
            checkpoint_dir(self.spark)
            named = self.pending(name).select("invoice_no")
            requester = restrict_to_invoices(self.published("requester_lines"), named)
            funder = restrict_to_invoices(self.published("funder_lines"), named, "requester_invoice_no")
            self._sides[files] = (
                requester_invoice_facts(requester).checkpoint(), invoice_keys(funder, "requester_invoice_no").checkpoint()
            )
        return self._sides[files]

    def table(self, name: str) -> DataFrame:
        """Table ``name`` with every logged change applied."""
        if name == "invoice_changes":
            log = read_if_there(self.spark, change_log_path(self.root), INVOICE_CHANGES)
            return self.published(name) if log is None else log.distinct()
        if not self._pending.get(name):
            return self.published(name)
        if name == "notifications":
            return self._notifications()
        table = self.published(name)
        if name in LINE_TABLES and not self._has(name, APPLIED):
            table = without_copies(table)
        return apply_fold(name, table, joined_unsorted(self._fold(name)), unique=True)

    def _fold(self, name: str) -> DataFrame:
        """The pending writes to table ``name``, one row per invoice, without those that came too late.

        They are folded once for all uses.
        """
        if name not in self._folds:
            folded = batch_fold(name, self.pending(name), *self.sides(name))
            if self._has(name, LAST_WRITES):
                folded = only_newer(folded, TABLE_KEYS[name][1], self._last_writes(name))
            checkpoint_dir(self.spark)
            self._folds[name] = folded.checkpoint()
        return self._folds[name]

    def _last_writes(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name + LAST_WRITES])

    def _notifications(self) -> DataFrame:
        """Stored notifications and those that pending changes send.

        A message names the percentage that stood before its change among the pending ones, or else the
        one on the published lines.
        """
        stored = self.published("notifications")
        new = with_new_ids(
            notifications_against(self.pending("notifications"), *self.sides("notifications")), self.notification_id_base()
        )
        if not self._has("notifications", APPLIED):
            return stored.distinct().unionByName(new)
        return stored.unionByName(new.join(stored.select("notification_id"), "notification_id", "left_anti"))

    def notification_id_base(self) -> int:
        """Largest notification id from before any change; new ids are counted from there."""
        if self.published_with("notifications", NOTIFICATION_ID_BASE):
            return self.spark.read.parquet(self.paths[NOTIFICATION_ID_BASE]).first()[0]
        return self.published("notifications").agg(F.max("notification_id")).first()[0] or 0

    def rejected_changes(self) -> DataFrame:
        """Changes rejected so far: those published with the requester lines, and pending ones."""
        new = rejections_against(self.pending("requester_lines"), *self.sides("requester_lines"))
        if not self.published_with("requester_lines", "rejected_changes"):
            return new
        stored = self.spark.read.parquet(self.paths["rejected_changes"])
        return stored.unionByName(new.join(stored.select("change_seq"), "change_seq", "left_anti"))

    def overwrite(self, name: str, invoices: DataFrame, columns: list[str]) -> None:
        """Note that the next publishing sets ``columns`` of table ``name`` for ``invoices`` (one column).

        Changes that arrive late, with a lower sequence number than one already logged, leave them as set.
        """
        self._overwritten.append((name, invoices, columns))

    def _new_last_writes(self, name: str) -> DataFrame:
        """Last write of each invoice and column of table ``name``: stored, pending and noted ones."""
        parts = [self._last_writes(name)] if self._has(name, LAST_WRITES) else []
        if self._pending[name]:
            folded = self._fold(name)
            stamps = [c for c in folded.columns if c.startswith("_s_")]
            parts.append(folded.select(F.col(TABLE_KEYS[name][1]).alias("invoice_no"), *stamps))
        if not parts:
            columns = "".join(f", _s_{c} bigint" for c in written_columns(name))
            return self.spark.createDataFrame([], "invoice_no string" + columns)
        writes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        stamps = [c for c in writes.columns if c.startswith("_s_")]
        for table, invoices, columns in self._overwritten:
            if table == name:
                latest = writes.agg(F.max(F.greatest(*stamps))).first()[0]
                set_now = {f"_s_{c}": F.lit(latest).cast("bigint") for c in columns}
                noted = invoices.select(F.col(invoices.columns[0]).alias("invoice_no")).withColumns(set_now)
                writes = writes.unionByName(noted, allowMissingColumns=True)
        return writes.groupBy("invoice_no").agg(*[F.max(c).alias(c) for c in stamps])

    def publish(self, run_id: str, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Publish new versions of ``tables``, made from this lake's tables.

        While changes are pending, all tables that changes write are published with them, so they stay in step.
        """
        known = [name for name in CHANGING if name in self.paths]
        outputs, also_as = dict(tables), {}
        if any(self._pending[name] for name in known):
            outputs |= {name: self.table(name) for name in known if name not in outputs}
        rewritten = [name for name in known if name in outputs]
        if rewritten:
            outputs[APPLIED] = self.files.select("file")
            also_as = {name + APPLIED: APPLIED for name in rewritten}
            outputs |= {name + LAST_WRITES: self._new_last_writes(name) for name in rewritten if name in TABLE_KEYS}
        if "requester_lines" in rewritten and "funder_lines" in known:
            outputs["rejected_changes"] = self.rejected_changes()
        if "notifications" in rewritten:
            base = [(self.notification_id_base(),)]
            outputs[NOTIFICATION_ID_BASE] = self.spark.createDataFrame(base, "notification_id_base bigint")
        started_from = {name: self.paths.get(name) for name in {*known, *tables}}
        return publish(self.spark, self.root, run_id, outputs, 4, started_from, also_as)


def publish_current(
    spark: SparkSession, root: str, run_id: str, compute: Callable[[CurrentLake], dict[str, DataFrame]]
) -> dict[str, str]:
    """Publish what ``compute`` makes of the current tables, computing again if another run came between."""

    def run() -> dict[str, str]:
        lake = CurrentLake(spark, root)
        return lake.publish(run_id, compute(lake))

    return until_published(run)


def run_compaction(spark: SparkSession, root: str, run_id: str) -> dict[str, str]:
    """Publish the current tables and notifications, and the changes rejected so far, together."""
    return publish_current(spark, root, run_id, lambda lake: {name: lake.table(name) for name in CHANGING})


def run_change_batch(spark: SparkSession, root: str, invoice_changes: DataFrame, run_id: str) -> dict[str, str]:
    """Log a batch of change requests and publish all tables with it applied."""
    log_changes(root, invoice_changes)
    return run_compaction(spark, root, run_id)


def notification_log(
    notifications: DataFrame, requester_lines: DataFrame, funder_lines: DataFrame, invoice_changes: DataFrame
) -> DataFrame:
    """Stored notifications, one row per id, and those that the changes send, counted on from the largest id."""
    stored = notifications.withColumn("invoice_no", trimmed("invoice_no")).distinct()
    base = notifications.agg(F.max("notification_id")).first()[0] or 0
    return stored.unionByName(with_new_ids(derive_notifications(requester_lines, funder_lines, invoice_changes), base))


def notification_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("notifications", "requester_lines", "funder_lines", "invoice_changes")
    return notification_log(*[read_table(spark, base_dir, n) for n in names])


NOTIFICATION_LOG_SQL = f"""
SELECT DISTINCT notification_id, audience, trim(invoice_no, ' ') AS invoice_no, notification_type, notification_date, message,
       is_read, created_at, updated_at
FROM notifications
UNION ALL
SELECT (SELECT coalesce(max(notification_id), 0) FROM notifications) + change_seq, audience, invoice_no, notification_type,
       notification_date, message, is_read, created_at, CAST(NULL AS TIMESTAMP)
FROM ({DERIVE_NOTIFICATIONS_SQL})
"""


COMMON_COLUMNS = (
    "request_id int, request_label string, funder_request_id int, funder_request_label string, request_status_id int, "
    "request_status string, funder_status_id int, funder_status string, payment_status_id int, payment_status string, "
    "advance_percentage decimal(5,2), advance_amount decimal(18,2), balance_amount decimal(18,2), credit_period int, "
    "rerequest_percentage double, rerequest_amount decimal(18,2), request_date timestamp_ntz, adv_paid_date timestamp_ntz, "
    "closing_date timestamp_ntz, closing_amt decimal(18,2), comment string, transaction_id string, "
    "transaction_date timestamp_ntz, from_bank_details string, to_bank_details string, transaction_amt decimal(18,2), "
    "remarks string"
)


def in_one_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """The tables that changes write, one below the other: table name, row id, invoice and the columns written."""
    parts = []
    for name, (number, _) in TABLE_KEYS.items():
        table = tables[name]
        row_id = F.col("id") if "id" in table.columns else F.lit(None)
        columns = [c.strip().split(" ") for c in COMMON_COLUMNS.split(", ")]
        parts.append(table.select(
            F.lit(name).alias("table_name"), row_id.cast("bigint").alias("row_id"), trimmed(number).alias("invoice_no"),
            *[(F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns],
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
