"""DuckDB SQL stating what some jobs return, over the input tables as views of the same names.

A file may read the result of another file by a relation name listed in
``DERIVED``; those results are prepended as common table expressions.
"""

import re
from pathlib import Path

# Relation name -> file whose result it names.
DERIVED = {
    "measures": "batch_measures",
    "metrics": "calculate_metrics",
    "incidents_raised": "build_incidents",
    "thresholds_rated": "classify_thresholds",
    "line_failures": "validate_records",
    "coerced_lines": "coerce_records",
    "redeliveries": "redelivery_outcomes",
    "row_findings": "check_row_constraints",
    "key_findings": "check_unique_keys",
    "reference_findings": "check_foreign_keys",
}


def _text(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text().strip().rstrip(";")


def _code(text: str) -> str:
    return "\n".join(line.split("--", 1)[0] for line in text.splitlines())


def _uses(text: str) -> list[str]:
    code = _code(text)
    return [rel for rel in DERIVED if re.search(rf"\b{rel}\b", code)]


def reference_sql(name: str) -> str:
    order: list[str] = []

    def visit(text: str, own: str) -> None:
        for rel in _uses(text):
            if DERIVED[rel] != own and rel not in order:
                visit(_text(DERIVED[rel]), DERIVED[rel])
                order.append(rel)

    body = _text(name)
    visit(body, name)
    if not order:
        return body
    ctes = ",\n".join(f"{rel} AS (\n{_text(DERIVED[rel])}\n)" for rel in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
