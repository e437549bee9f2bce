"""A small, deliberately corrupted synthetic dataset with many ties, duplicates, nulls and invalid values."""

import json
from random import Random

from tests import samples

_NUMBERS = ["0", "10", "10.10", "20.2", "120", "100", " 80 ", "1e2", "+5", "0.123456"]
_NUMBERS += ["-7", "NaN", "12d", "$5", "", None]
_FEED_DATES = [
    *(f"2025-{month:02d}-15" for month in (1, 2, 3, 5, 6, 7, 8, 9)),
    "2025-02-30",
    "2025-1-5",
    None,
]
_FHIR_DATES = [
    "2025",
    "2025-03",
    "2024-11-30",
    "2025-02-01T23:30:00-05:00",
    "2025-06-15",
]
_FHIR_DATES += ["2025-02-30", "2025-03T1", "x"]
_CODES = ["00100", "00100 ", "a200", "A200", "B300", None]
_SYSTEMS = [
    "https://a.example/codesystem/eob-type",
    "https://a.example/fhir/CodeSystem/Adjudication",
    "https://a.example/resources/codesystem/adjudication",
    "https://a.example/C4BBAdjudication",
    "https://a.example/hcpcs",
    "https://a.example/cpt",
    "https://a.example/CPT",
    "https://a.example/local",
]
_MALFORMED_FILES = [
    None,
    "",
    "<html>",
    '{"resourceType": "Patient"',
    "[]",
    "null",
    '{"resourceType": "Patient"} {}',
]


class _RandomDataGenerator(Random):
    def pick(self, *options: object) -> object:
        return self.choice(options)

    def rows(self, count: int, **options: list) -> list[dict]:
        return [
            {column: self.choice(values) for column, values in options.items()}
            for _ in range(count)
        ]

    def some(self, factory, max_count: int = 3) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def damaged(self, value: object) -> object:
        """Corrupt a value by randomly dropping fields and setting fields and elements to null or empty."""
        if self.random() < 0.06:
            return self.pick(None, None, type(value)())
        if isinstance(value, dict):
            return {
                key: self.damaged(field)
                for key, field in value.items()
                if self.random() > 0.04
            }
        return (
            [self.damaged(element) for element in value]
            if isinstance(value, list)
            else value
        )

    def concept(self, *codes: str) -> dict:
        def make_coding() -> dict:
            return self.rows(
                1,
                system=_SYSTEMS,
                code=codes,
                display=["One", "Two"],
                version=["1", None],
            )[0]

        return {
            "coding": [make_coding(), *self.some(make_coding, 1)],
            "text": self.pick(None, None, "Free text"),
        }

    def party(self) -> dict:
        identifier = {"system": "npi", "value": self.pick("N1", "N2", "N3", None)}
        return {
            "reference": self.pick("Organization/1", None, None),
            "identifier": identifier,
            "display": "Party",
        }

    def period(self) -> dict:
        return {"start": self.choice(_FHIR_DATES), "end": self.choice(_FHIR_DATES)}

    def reference(self, resource_type: str, id_prefix: str) -> dict:
        base_path = self.pick(
            f"{resource_type}/", f"https://a.example/{resource_type}/", ""
        )
        return {
            "reference": base_path
            + self.pick(*(f"{id_prefix}{number}" for number in range(12)), "")
        }

    def adjudication(self) -> dict:
        codes = [row["adjudication_code"] for row in samples.ADJUDICATION_CODES]
        amount = {"value": self.pick(0, 0.1, 0.2, -0.3, 25, 99.99), "currency": "USD"}
        return {"category": self.concept(*codes, "paid", "NEW"), "amount": amount}

    def item(self) -> dict:
        return {
            "sequence": self.randint(1, 2),
            "service": self.pick(self.concept("S1", "S2"), None),
            "productOrService": self.concept("D1", "D2"),
            "servicedDate": self.choice(_FHIR_DATES),
            "servicedPeriod": self.period(),
            "quantity": {"value": 2},
            "careTeamSequence": self.pick([1], None, None),
            "careTeamLinkId": self.pick([1], None, None),
            "adjudication": self.some(self.adjudication, 6),
        }

    def claim_fields(self) -> dict:
        def make_diagnosis() -> dict:
            diagnosis_types = self.some(lambda: self.concept("main", "other"), 2)
            return {
                "sequence": 1,
                "diagnosisCodeableConcept": self.concept("I10", "E11"),
                "type": diagnosis_types,
            }

        return {
            "status": self.pick("active", "cancelled"),
            "type": self.concept("PDE", "CARRIER", "OUTPATIENT", "DME", "pharmacy"),
            "patient": self.reference("Patient", "B"),
            "provider": self.party(),
            "billablePeriod": self.period(),
            "insurance": [{"coverage": self.reference("Coverage", "V")}],
            "payment": {"amount": {"value": 12.5}},
            "careTeam": self.some(
                lambda: {
                    "provider": self.party(),
                    "role": self.concept("performing", "aide"),
                },
                2,
            ),
            "diagnosis": self.some(make_diagnosis),
            "item": self.some(self.item),
            "addItem": self.some(
                lambda: {"adjudication": self.some(self.adjudication, 1)}, 1
            ),
            "total": self.some(self.adjudication, 1),
        }

    def patient_fields(self) -> dict:
        return {
            "gender": "other",
            "birthDate": self.choice(_FHIR_DATES),
            "deceasedBoolean": self.pick(True, False),
            "deceasedDateTime": self.pick("2025", None, None),
            "address": self.rows(
                self.randint(0, 3),
                use=["home", "Home", "work"],
                state=["XA", "XB"],
                postalCode=["01"],
            ),
            "extension": [{"extension": [{"matrix": [[1, None], []]}]}],
        }

    def coverage_fields(self) -> dict:
        return {
            "status": self.pick("active", "cancelled"),
            "type": self.concept("A", "B"),
            "beneficiary": self.reference("Patient", "B"),
            "subscriber": self.reference("Patient", "B"),
            "payor": self.some(self.party, 2),
            "period": self.period(),
        }

    def resource(self) -> object:
        claim = ("ExplanationOfBenefit", f"E{self.randrange(60)}", self.claim_fields)
        resource_type, resource_id, make_fields = self.pick(
            *[claim] * 4,
            ("Patient", f"B{self.randrange(9)}", self.patient_fields),
            ("Coverage", f"V{self.randrange(9)}", self.coverage_fields),
            (self.pick("patient", "Claim"), "X", dict),
        )
        tags = [
            {
                "system": "https://a.example/source-dataset",
                "code": self.pick("oak", "ash"),
            },
            {
                "system": "https://a.example/provenance-classification",
                "code": "official_cms_synthetic",
            },
        ]
        return self.damaged(
            {"resourceType": resource_type, "id": resource_id, "meta": {"tag": tags}}
            | make_fields()
        )

    def page(self) -> dict:
        urls = [*(f"u{number}" for number in range(14)), ""]
        links = [
            {"relation": relation, "url": self.choice(urls)}
            for relation in ("self", "next", "previous", "next")
        ]
        entries = self.some(
            lambda: self.pick(*[{"resource": self.resource()}] * 8, {}, None), 8
        )
        links = self.damaged(links[: self.randint(1, 4)])
        return {"resourceType": "Bundle", "id": "page", "link": links, "entry": entries}


def _generate_csv_lines(rng: _RandomDataGenerator) -> list[dict]:
    cells = ["5", " 7.5 ", "0", "*", "", '""', '"Oak, ""Old"" Clinic"', "xa", '"12"']
    lines = [{"file_name": "headless.csv", "line_no": 4, "line_text": None}]
    for number in range(12):
        aliases = rng.sample([row["header_alias"] for row in samples.ALIASES] * 2, 45)
        header = [
            rng.pick(name, name.upper(), f'" {name.replace("_", " - ")} ($)"')
            for name in aliases
        ]
        records = [
            ",".join(rng.choices(cells, k=rng.pick(0, 20, 45, 50))) for _ in range(10)
        ]
        texts = [",".join(header[: rng.pick(12, 45, 45)]), *records, None]
        lines += [
            {"file_name": f"{number}.csv", "line_no": 3 + n, "line_text": text}
            for n, text in enumerate(texts)
        ]
    return lines


def _generate_decisions(rng: _RandomDataGenerator, timestamps: list) -> list[dict]:
    return rng.rows(
        120,
        eob_id=[*(f"E{number}" for number in range(70)), None],
        outcome=["approved", "approved", "denied", "DENIED", "pending", None],
        payment_date=_FEED_DATES,
        decided_at=timestamps,
    )


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of each raw table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    timestamps = [samples.timestamp_at(hours) for hours in (-1, 0, 5, 900)]
    claims = rng.rows(
        500,
        claim_id=[*(f"C{number}" for number in range(600)), "c1", "C1 ", None],
        member_id=["M1", "M2", "M3", "m3", "", None],
        provider_id=[*"PPPPPPQQRSTUVW", None],
        provider_name=["Elm"] * 6 + ['Ünal, "Sons"\nand Co', None],
        service_date=_FEED_DATES,
        paid_date=_FEED_DATES,
        procedure_code=_CODES,
        service_category=["Office", "Office", "Scans", None],
        billed_amount=[*["120", "150"] * 30, *_NUMBERS, "9000"],
        allowed_amount=_NUMBERS,
        paid_amount=_NUMBERS,
        member_responsibility=_NUMBERS,
        denial_flag=[0] * 12 + [1, 2, -1, None],
        region=["Coastal"] * 4 + ["North", None],
        payer=["Group"] * 5 + ["Aid", None],
        member_months=["1000", "1010", "junk", None],
        medicare_benchmark_amount=_NUMBERS,
    )
    contents = [
        *_MALFORMED_FILES,
        *(rng.page() for _ in range(40)),
        *(json.dumps(rng.resource()) for _ in range(60)),
    ]
    ingestion_metadata = rng.rows(
        len(contents), source_system=["portal", "bulk"], ingested_at=timestamps
    )
    log_entries = rng.rows(
        40,
        beneficiary_alias=[f"cms-sandbox-B{number}" for number in range(12)],
        extraction_status=["completed", "COMPLETED", "failed", None],
        error_text=["timed out", None],
        updated_at=timestamps,
    )
    return {
        "claim_extract": rng.sample(samples.feed_rows(*claims), len(claims)),
        "fee_schedule": rng.rows(
            20,
            procedure_code=_CODES[1:],
            benchmark_amount=_NUMBERS,
            year=["2024", "2025", "2025.0", "2026.5", "CY27"],
        ),
        "provider_services": rng.rows(
            40,
            rndrng_prvdr_last_org_name=[" Oak ", "", None],
            rndrng_prvdr_first_name=["Ash", " ", "", None],
            rndrng_prvdr_state_abrvtn=["xa ", "XA", None],
            hcpcs_cd=[*_CODES[:3], None],
            hcpcs_desc=["Visit", "visit ", None],
            tot_srvcs=_NUMBERS,
            avg_sbmtd_chrg=_NUMBERS,
            avg_mdcr_alowd_amt=_NUMBERS,
            avg_mdcr_pymt_amt=_NUMBERS,
        ),
        "benchmark_csv_lines": _generate_csv_lines(rng),
        "fhir_files": [
            row | metadata
            for row, metadata in zip(samples.file_rows(*contents), ingestion_metadata)
        ],
        "extraction_targets": rng.rows(
            30, beneficiary_id=[*(f"B{number}" for number in range(4, 16)), None]
        ),
        "extraction_log": [
            entry | {"entry_id": number} for number, entry in enumerate(log_entries)
        ],
        "eob_decisions": [
            decision | {"decision_id": number}
            for number, decision in enumerate(_generate_decisions(rng, timestamps))
        ],
    }
