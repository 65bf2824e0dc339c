"""String expressions for transaction references (UTRs)."""

from string import ascii_lowercase, ascii_uppercase


def ascii_upper(text: str) -> str:
    """Upper-case ASCII letters only, so Unicode case mapping cannot make references collide."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def canonical_utr(utr: str) -> str:
    """Normalize a reference by keeping only ASCII letters and digits and upper-casing them."""
    return ascii_upper(f"regexp_replace({utr}, '[^A-Za-z0-9]', '')")


def corrupt_utr(utr: str = "utr", txn_id: str = "txn_id") -> str:
    """Inject a UTR defect: lower-case it for even ids, drop its last four characters for odd ids."""
    return f"if({txn_id} % 2 = 0, lower({utr}), left({utr}, length({utr}) - 4))"


def classify_utr_corruption(switch_utr: str, bank_utr: str) -> str:
    """Classify a reference mismatch by the least severe corruption type that explains it."""
    return f"""CASE
        WHEN {switch_utr} IS NULL OR {bank_utr} IS NULL THEN 'ABSENT'
        WHEN {ascii_upper(switch_utr)} = {ascii_upper(bank_utr)} THEN 'CASE'
        WHEN {canonical_utr(switch_utr)} = {canonical_utr(bank_utr)} THEN 'PUNCTUATION'
        WHEN startswith({switch_utr}, {bank_utr}) THEN 'TRUNCATED'
        WHEN startswith({bank_utr}, {switch_utr}) THEN 'EXTENDED'
        ELSE 'OTHER' END"""
