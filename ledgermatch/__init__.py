"""Reconcile a payment switch's ledger with a bank's settlement file, on Spark."""

from ledgermatch.operators.fuzzy import FuzzyRule
from ledgermatch.operators.injection import DEFAULT_RATES, DefectPlan, inject_defects
from ledgermatch.operators.reconciliation import Reconciliation, reconcile
from ledgermatch.operators.summary import summarize
from ledgermatch.operators.verification import verify
from ledgermatch.plans.jobs import (
    current_run,
    inject_job,
    publish_run,
    run_job,
    verify_job,
)
from ledgermatch.session import build_session
from ledgermatch.sources.ledgers import normalize_ledger, read_ledgers, scan_ledger

__all__ = [
    "DEFAULT_RATES",
    "DefectPlan",
    "FuzzyRule",
    "Reconciliation",
    "build_session",
    "current_run",
    "inject_defects",
    "inject_job",
    "normalize_ledger",
    "publish_run",
    "read_ledgers",
    "reconcile",
    "run_job",
    "scan_ledger",
    "summarize",
    "verify",
    "verify_job",
]
