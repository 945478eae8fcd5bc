"""A small synthetic dataset covering the edge cases that the sources may contain.

All data, including the corrupted text, is generated for the tests. Values are drawn from narrow
ranges so that ties, duplicates and boundary cases are common. Keys are skewed: one id and one
merchant each account for a third of the rows.
"""

import random
from datetime import date, timedelta

from settlekit.domain import CATEGORIES, SETTLEMENT_FIELDS
from tests.builders import make_uuid

DAYS = [
    str(date(2025, 4, 24) + timedelta(days)) for days in (0, 1, 6, 7, 8, 9, 10, 15, 16)
]
TIMES_OF_DAY = ["00:00:00", "12:00:00", "12:02:00", "12:04:01", "23:59:59"]
AMOUNTS = [9.99, 10.0, 10.0, 10.0, 10.01, 10.02, 10.03, 20.0]
EDGE_CASE_AMOUNTS = [2.675, 0.495, 0.494, 0.0, -5.0, 500000.004, 500000.005, 1e12]
MERCHANTS = ["M_1"] * 5 + ["M_2", "M_2", "M_3", "M_4", "M_5", "M_UNLISTED", None]
FILES = [f"feed_{feed}/settlement_{day}.csv" for feed in "ab" for day in DAYS[1:]]
UNDATED_FILES = ["settlement_latest.csv", "settlement_2025-04-31.csv", FILES[0] + "\n"]

MALFORMED_VALUES = {
    "transaction_id": [
        None,
        "",
        "cut-id",
        make_uuid(5).upper(),
        f" {make_uuid(6)} ",
        make_uuid(7) + "\n",
    ],
    "merchant_id": [None, "", "  ", "m_1", " M_2 ", "\tM_1"],
    "amount": [
        "10,00",
        "10",
        "-0.5",
        " 10.01",
        "1,234",
        "1.234,56",
        "1e1",
        "10.",
        "+1",
        "٣",
        None,
    ],
    "currency": [None, "brl", " BRL ", "R$", "BRLX", "XYZ"],
    "settled_at": [
        None,
        "2025-04-31T12:00:00Z",
        "2025-05-01T24:00:00Z",
        "2025-05-01 12:00:00",
        "2025-05-01T12:00:00.5Z",
        "2025-05-01T12:00:00z",
        " 2025-05-01T12:00:00Z ",
        "2025-05-01T00:10:00+05:30",
    ],
    "processor_reference": [
        None,
        "",
        'a,"b"',
        "two\nlines",
        "cr\r",
        " R-1 ",
        "r-1",
        "x" * 5000,
    ],
    "status": [None, "settled", " Reversed", "PENDING"],
}


class _RowGenerator(random.Random):
    def number(self, min_value: int, max_value: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(min_value, max_value)

    def time(self, day: str | None = None, zones: tuple[str, ...] = ("+00:00",)) -> str:
        return f"{day or self.choice(DAYS)}T{self.choice(TIMES_OF_DAY)}{self.choice(zones)}"

    def amount(self) -> float:
        return self.choice(EDGE_CASE_AMOUNTS if self.random() < 0.1 else AMOUNTS)

    def currency(self) -> str:
        return self.choice(["BRL"] * 7 + ["USD"])

    def logged(self, rows: list[dict], ops: str = "IIIUUUD") -> list[dict]:
        """Convert rows to CDC events. Events sharing id, op and timestamp are exact duplicates."""
        changes = [
            row | {"op": self.choice(ops), "_timestamp": self.time()} for row in rows
        ]
        distinct = list(
            {(c["id"], c["op"], c["_timestamp"]): c for c in changes}.values()
        )
        return distinct + self.choices(distinct, k=len(distinct) // 8)

    def transaction(self) -> dict:
        number = self.number(2, 220)
        return {
            "id": number + 1000 * self.randrange(12 if number == 1 else 2),
            "transaction_id": make_uuid(number),
            "merchant_id": self.choice(MERCHANTS),
            "amount": self.amount(),
            "currency": self.currency(),
            "status": self.choice(
                ["COMPLETED"] * 8 + ["PENDING", "FAILED", "completed"]
            ),
            "description": self.choice([None, "", ' "quoted",\nbroken 🧾 ']),
            "created_at": self.time(
                zones=("+00:00", "+00:00", "+00:00", "Z", "", "-03:00")
            ),
            "updated_at": self.time(),
            "payment_method": self.choice([None, "pix", "boleto"]),
        }

    def fields(self, file_name: str) -> dict:
        day = file_name[-14:-4] if file_name in FILES and self.random() < 0.8 else None
        fields = {
            "transaction_id": make_uuid(self.number(120, 330)),
            "merchant_id": self.choice(MERCHANTS),
            "amount": f"{self.amount():.2f}",
            "currency": self.currency(),
            "settled_at": self.time(day, ("Z", "Z", "Z", "", "-03:00")),
            "processor_reference": f"R-{self.number(2, 400)}",
            "status": self.choice(["SETTLED"] * 3 + ["REVERSED"]),
        }
        malformed = {
            name: self.choice(MALFORMED_VALUES[name])
            for name in fields
            if self.random() < 0.06
        }
        return fields | malformed

    def lines(self, count: int) -> list[dict]:
        file_names = self.choices(FILES * 4 + UNDATED_FILES, k=count)
        lines = [{"file_name": name} | self.fields(name) for name in file_names]
        duplicates = self.choices(lines, k=count // 8)
        resends = [row | {"file_name": self.choice(FILES)} for row in duplicates]
        return self.sample(lines + duplicates + resends, k=count + 2 * len(duplicates))

    def inbox_file(self, file_name: str, existing_lines: list[dict]) -> list[dict]:
        def format_csv_field(value: str | None) -> str:
            text = (value or "").replace("\n", "")
            needs_quotes = set(text) & set(',"') or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        columns = self.sample(SETTLEMENT_FIELDS, k=self.choice([7] * 7 + [6]))
        extra_columns = self.choice([[], ["remark"], ["AMOUNT"]])
        header = [
            self.choice([name, name.upper(), f" {name} "]) for name in columns
        ] + extra_columns
        lines = [self.choice(["", "\ufeff"]) + ",".join(map(format_csv_field, header))]
        for _ in range(self.choice([0, 8, 14])):
            fields = (
                self.choice(existing_lines)
                if self.random() < 0.4
                else self.fields(file_name)
            )
            text = ",".join(
                [format_csv_field(fields[name]) for name in columns]
                + ['"x,y"'] * len(extra_columns)
            )
            malformed = [
                None,
                "",
                " ",
                text + ",",
                text[: text.rfind(",")],
                '"' + text,
                text + '"x',
            ]
            lines.append(self.choice(malformed) if self.random() < 0.2 else text)
        line_ending = self.choice(["", "\r"])
        rows = [
            {
                "file_name": file_name,
                "line_no": line_no,
                "line_text": text and text + line_ending,
            }
            for line_no, text in enumerate(lines, start=1)
        ]
        return rows[1:] if self.random() < 0.05 else rows

    def partner_entry(self, entry_id: int) -> dict:
        uuid_hex = make_uuid(self.number(2, 330)).replace("-", "")
        return {
            "entry_id": entry_id,
            "payment_uuid": self.choice(
                [uuid_hex.upper()] * 8 + [uuid_hex, uuid_hex[:-1], None]
            ),
            "seller_code": self.choice(["m_1", " m_2 ", "", None]),
            "amount_minor": self.choice([1000] * 6 + [-1001, 0, None, -(2**63)]),
            "currency_number": self.choice([986] * 7 + [840, 978, 392, None]),
            "event_time": self.choice(
                [1_746_143_999_000_000] * 5 + [1_746_144_000_000_000, None]
            ),
            "event_kind": self.choice(
                ["PAID"] * 7 + ["REFUND", "CHARGEBACK", "FEE", None]
            ),
        }

    def run(self) -> dict:
        run_id = self.randint(1, 45)
        file_name = [*FILES[2:], "feed_c/settlement_2025-05-12.csv"][
            run_id % 15 if run_id % 4 else 0
        ]
        return {
            "id": run_id,
            "reference_date": file_name[-14:-4],
            "file_name": file_name,
            "status": self.choice(["COMPLETED"] * 5 + ["FAILED", "IN_PROGRESS"]),
            "total_transactions": self.choice([None, None, 0, 30]),
            "started_at": self.time(DAYS[0]),
            "completed_at": self.choice([None, self.time()]),
            "created_at": self.time(),
        }

    def result(self) -> dict:
        return {
            "id": self.randint(1, 900),
            "run_id": self.randint(1, 47),
            "transaction_id": make_uuid(self.number(100, 240)),
            "merchant_id": self.choice(MERCHANTS),
            "category": self.choice([*CATEGORIES, *CATEGORIES, "DISPUTED"]),
            "internal_amount": self.choice([None, 10.0, self.amount()]),
            "processor_amount": self.choice([None, 10.0, self.amount()]),
            "difference": self.choice([None, 0.0, 0.01, -0.01]),
            "created_at": self.time(),
        }

    def registration(self) -> dict:
        number = self.choice([1, 2, 3, 4, self.randint(5, 40)])
        owner_id = self.randint(1, 60)
        return {
            "id": number + 100 * self.randrange(2),
            "merchant_id": f"M_{number}",
            "legal_name": self.choice(["Açaí Ltda"] * 4 + ["Acai Ltda", None]),
            "trade_name": "Loja",
            "tax_document": self.choice(
                [
                    None,
                    None,
                    "-",
                    f"{owner_id:08}000100",
                    f"00.000.{owner_id:03}/0001-00",
                    f"{owner_id:08}",
                ]
            ),
            "primary_cnae": self.choice(["0111301"] * 4 + ["4712100", None]),
            "created_at": self.time(),
            "updated_at": self.time(),
        }


def generate_edge_case_sources(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    changes = generator.logged([generator.transaction() for _ in range(700)])
    batches = generator.choices([{1}, {2}, {1, 2}], [4, 3, 1], k=len(changes))
    lines = generator.lines(600)
    entries = [generator.partner_entry(entry_id) for entry_id in range(80)]
    inbox = [
        generator.inbox_file(f"resend_{name}", lines) for name in FILES + UNDATED_FILES
    ]
    return {
        "transactions_batch_1": [
            row for row, batch_ids in zip(changes, batches) if 1 in batch_ids
        ],
        "transactions_batch_2": [
            row for row, batch_ids in zip(changes, batches) if 2 in batch_ids
        ],
        "settlement_rows": lines,
        "settlement_inbox": [row for file in inbox for row in file],
        "partner_settlements": entries + entries[:10],
        "reconciliation_runs": generator.logged(
            [generator.run() for _ in range(90)], "IIIUUUUUUD"
        ),
        "reconciliation_results": generator.logged(
            [generator.result() for _ in range(1200)]
        ),
        "enterprise_company": generator.logged(
            [generator.registration() for _ in range(150)]
        ),
    }
