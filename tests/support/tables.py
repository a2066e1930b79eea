"""Write small input tables from row dictionaries. Missing columns default to null."""

from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
CODE = pa.int32()
NUMBER = pa.int64()
AMOUNT = pa.decimal128(18, 6)
TIMESTAMP = pa.timestamp("us", tz="UTC")
POSITION_COLUMNS = {"snapshot": TEXT, "row_no": NUMBER}
ACCOUNT_COLUMNS = {
    "konto": NUMBER,
    "kontonavn": TEXT,
    "prosess": NUMBER,
    "prosessnavn": TEXT,
    "konto_tekst": TEXT,
}
TABLE_SCHEMAS = {
    "snapshot_files": {
        "snapshot": TEXT,
        "run_date": pa.date32(),
        "modified_at": TIMESTAMP,
    },
    "lease_sheet": {
        **POSITION_COLUMNS,
        "kostsenter": NUMBER,
        "rgno": TEXT,
        "ivno": NUMBER,
        "kodeforklaring": TEXT,
        "periode": TEXT,
        "ivam": AMOUNT,
        "moms": AMOUNT,
        "ivam_ink_moms": AMOUNT,
        "vtcd": CODE,
        "cuno": NUMBER,
    },
    "pass_on_sheet": {
        **POSITION_COLUMNS,
        "kostsenter": NUMBER,
        "kundnr": NUMBER,
        "picd": NUMBER,
        "rgno": TEXT,
        "piam": AMOUNT,
        "pivt": CODE,
        "piiv": NUMBER,
        "mva": AMOUNT,
    },
    "voucher_sheet": {
        **POSITION_COLUMNS,
        "kopcno": NUMBER,
        "kostsenter_beskrivelse_3": NUMBER,
    },
    "lease_accounts": {
        "kodeforklaring": TEXT,
        **ACCOUNT_COLUMNS,
        "periodisering": TEXT,
    },
    "pass_on_accounts": {"picd": NUMBER, "pids": TEXT, **ACCOUNT_COLUMNS},
    "lease_account_changes": {
        "row_no": NUMBER,
        "kodeforklaring": TEXT,
        **ACCOUNT_COLUMNS,
    },
    "site_files": {
        "site_id": NUMBER,
        "folder": TEXT,
        "file_name": TEXT,
        "modified_at": TIMESTAMP,
        "content": pa.binary(),
    },
}


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow format. Amounts may be strings or integers."""

    def get_value(row: dict, column: str) -> object:
        value = row.get(column)
        return (
            Decimal(value)
            if value is not None and TABLE_SCHEMAS[table_name][column] == AMOUNT
            else value
        )

    columns = {
        column: [get_value(row, column) for row in rows]
        for column in TABLE_SCHEMAS[table_name]
    }
    return pa.table(columns, schema=pa.schema(TABLE_SCHEMAS[table_name]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder`. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_rows(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def sheet(table_name: str, snapshot: str, values: list[tuple]) -> list[dict]:
    """Build sheet table rows from tuples in schema order, numbering them from 1."""
    return build_records(
        table_name, [(snapshot, n, *row) for n, row in enumerate(values, start=1)]
    )


def build_records(table_name: str, values: list[tuple]) -> list[dict]:
    """Convert tuples in schema order to row dictionaries."""
    return [dict(zip(TABLE_SCHEMAS[table_name], row, strict=True)) for row in values]


def build_snapshot_file_row(snapshot: str, run_date: str) -> dict:
    modified_at = datetime.fromisoformat(run_date).replace(tzinfo=UTC)
    return {
        "snapshot": snapshot,
        "run_date": modified_at.date(),
        "modified_at": modified_at,
    }
