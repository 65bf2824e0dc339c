"""Edge-case test rows for every table. All data, including the corrupted text, is synthetic.

Values are sampled from small pools so that duplicates, near-duplicates, ties and nulls are common.
"""

from datetime import date, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ledgermatch.schema import DEFECT_CLASSES, LEDGER_SCHEMA

NAMES = [
    "HILLTOP GROCERS MAIN ROAD",
    "HILLTOP GROCERS MARKET",
    "HILLTOP GROCERS",
    "HILLTOP GROCERY",
    "HILLTOP FUELS ",
    "hilltop grocers main road",
    "CAFÉ O'NEIL \\ SONS",
    "CAFÉ O'NEIL \\ SONS",
    "\U0001f6d2" * 15 + "A",
    "\U0001f6d2" * 15 + "B",
    "Ａ STORE",
    "",
]
DAYS = [date(2025, 3, 22) + timedelta(days=offset) for offset in range(11)]
CHOICES = {
    "txn_id": [None, -5, *range(120)],
    "amount_minor": [None, 0, -100, 100, 100, 101, 200, 300, 9_750, 10_000, 2**40],
    "currency": [None, "INR", "INR", "INR", "inr", "USD", "SGD", ""],
    "status": [None, *["SETTLED"] * 6, "FAILED", "settled", " SETTLED"],
    "counterparty": [None, *NAMES],
    "txn_time": [
        None,
        datetime(1969, 12, 31, 23, 50),
        datetime(2025, 3, 22, 23, 45),
        datetime(2025, 3, 22, 23, 59, 59, 999_999),
        datetime(2025, 3, 23),
    ],
    "settlement_date": [None, date(1970, 1, 1), date(2099, 12, 31), *DAYS],
}
ARRIVAL_TIMES = [
    datetime(2025, month, day) + timedelta(microseconds=offset)
    for month, day in [
        (2, 15),
        (3, 1),
        (3, 15),
        (3, 17),
        *((3, day) for day in range(23, 32)),
    ]
    for offset in (-1, 0, 1)
]
SIDE_VALUES = ["SWITCH", "BANK"] * 5 + ["switch", "BANK "]
EDGE_CASE_STRINGS = {
    "bigint": [
        " 7 ",
        "+7",
        "-0",
        "007",
        "7.0",
        "1,000",
        "７",
        "",
        "\t7",
        "7\n",
        str(2**63),
    ],
    "date": [
        *(" 2025-03-22", "0001-01-01", "1582-10-10", "9999-12-31"),
        *("2025-02-29", "2025-3-22", "2025", "0000-01-01", "22/03/2025", ""),
    ],
    "timestamp_ntz": [
        "2025-03-22T10:00:00.5 ",
        "0001-01-01 00:00:00",
        "2025-03-22 24:00:00",
        "2025-03-22 10:00",
        "2025-03-22 10:00:60",
        "2025-03-22 10:00:00Z",
        "2025-03-22 10:00:00.1234567",
    ],
}


def _values(rng):
    return {name: rng.choice(choices) for name, choices in CHOICES.items()}


def _mangle_reference(rng, utr):
    index = rng.randrange(len(utr))
    return rng.choice(
        [
            utr.lower(),
            utr[: rng.randrange(8, len(utr))],
            f" {utr}​",
            f"{utr[:index]}-{utr[index:]}",
            f"{utr[:index]}\U0001d4ac{utr[index + 1 :]}",
            f"{utr} PAID",
            rng.choice([None, "", "NOREF", "SWITCH", "BANK"]),
        ]
    )


def generate_edge_case_records(rng, num_payments=400):
    """Generate rows for both ledgers, including `side` and `received_at`."""
    rows = []
    for _ in range(num_payments):
        payment = {
            **_values(rng),
            "utr": "ODD25032" + "".join(rng.choices("AB012", k=6)),
        }
        for side in ("SWITCH", "BANK"):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                overrides = {
                    k: v for k, v in _values(rng).items() if rng.random() < 0.1
                }
                if rng.random() < 0.25:
                    overrides["utr"] = _mangle_reference(rng, payment["utr"])
                metadata = {
                    "side": side,
                    "record_id": f"{side[0]}-{len(rows)}",
                    "received_at": rng.choice(ARRIVAL_TIMES),
                    "batch_id": rng.choice([None, *range(12)]),
                }
                rows.append(payment | overrides | metadata)
    return rows


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_messages(rng, records):
    def generate_raw_value(row, name):
        if LEDGER_SCHEMA[name] in EDGE_CASE_STRINGS and rng.random() < 0.1:
            return rng.choice(EDGE_CASE_STRINGS[LEDGER_SCHEMA[name]])
        return None if row[name] is None or rng.random() < 0.02 else str(row[name])

    return [
        {
            "message_id": -i,
            "side": rng.choice([row["side"]] * 30 + [None, "bank"]),
            **{name: generate_raw_value(row, name) for name in LEDGER_SCHEMA},
            "received_at": rng.choice(ARRIVAL_TIMES),
        }
        for i, row in enumerate(rng.choices(records[:300], k=500))
    ]


def _generate_corrections(rng, records):
    return [
        {
            "change_id": -i,
            "side": rng.choice([row["side"], row["side"], rng.choice(SIDE_VALUES)]),
            "is_delete": (is_delete := rng.random() < 0.3),
            "record_id": row["record_id"],
            **({} if is_delete else {**_values(rng), "utr": row["utr"]}),
            "changed_at": rng.choice(ARRIVAL_TIMES[-4:]),
            "received_at": rng.choice(ARRIVAL_TIMES),
        }
        for i, row in enumerate(rng.choices(records[:80] + records[:1] * 30, k=200))
    ]


def _generate_decisions(rng, records):
    switch_ids, bank_ids = (
        [row["record_id"] for row in records[:200] if row["side"] == side] + ["UNKNOWN"]
        for side in ("SWITCH", "BANK")
    )
    pairs = [(rng.choice(switch_ids), rng.choice(bank_ids)) for _ in range(90)]
    return [
        {
            "decision_id": -i,
            "switch_record_id": switch_id,
            "bank_record_id": bank_id,
            "verdict": rng.choice(["SAME"] * 4 + ["same", "DIFFERENT", None]),
            "decided_at": rng.choice(ARRIVAL_TIMES[8:11]),
        }
        for i, (switch_id, bank_id) in enumerate(rng.choices(pairs, k=150))
    ]


def generate_edge_case_rows(seed):
    """Return the edge-case rows to append, keyed by table name."""
    rng = Random(seed)
    records = generate_edge_case_records(rng)

    def generate_rows(count, id_column, **choices):
        return [
            {
                id_column: row_id,
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            for row_id in range(-count, 0)
        ]

    trailers = generate_rows(
        14,
        "batch_id",
        business_date=[None, date(2025, 4, 9), *DAYS],
        declared_rows=[None, 0, 70],
        declared_amount_minor=[None, 0, 100],
        received_at=ARRIVAL_TIMES,
    )
    return {
        "switch_ledger": [row for row in records if row["side"] == "SWITCH"],
        "bank_settlement": [row for row in records if row["side"] == "BANK"],
        "defect_manifest": [
            {
                "txn_id": txn_id,
                "defect_class": rng.choice([*DEFECT_CLASSES, "duplicate"]),
            }
            for txn_id in rng.choices([None] * 10 + CHOICES["txn_id"], k=300)
        ],
        "clean_payments": [
            {**row, "txn_id": -i}
            for i, row in enumerate(records)
            if None not in row.values()
        ],
        "ledger_feed": _add_duplicates(rng, _generate_messages(rng, records)),
        "ledger_corrections": _add_duplicates(rng, _generate_corrections(rng, records)),
        "settlement_batches": _add_duplicates(
            rng, [{**row, "batch_id": -row["batch_id"]} for row in trailers]
        ),
        "review_decisions": _generate_decisions(rng, records),
        "fee_terms": generate_rows(
            40,
            "term_id",
            counterparty=NAMES,
            valid_from=DAYS[:4],
            fee_bps=[None, 0, 150, 250],
            fixed_fee_minor=[None, 0, 100],
        ),
        "fx_rates": generate_rows(
            30,
            "quote_id",
            currency=["SGD", "inr", "INR", "USD"],
            rate_date=DAYS[:6],
            inr_rate=[None, 0.0, -1.0, float("nan"), float("inf"), 61.5, 62.25],
        ),
    }


def write_edge_case_dataset(base_dir, output_dir, seed):
    """Copy the tables in `base_dir` to `output_dir`, appending edge-case rows to each."""
    for name, rows in generate_edge_case_rows(seed).items():
        base_table = pq.read_table(f"{base_dir}/{name}.parquet")
        table = pa.concat_tables(
            [base_table, pa.Table.from_pylist(rows, base_table.schema)]
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
