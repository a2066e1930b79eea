"""Explicit input schemas. Input types are never inferred."""

from dataclasses import dataclass

TEXT_TYPE = "string"
CODE_TYPE = "int"
NUMBER_TYPE = "bigint"
AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(38,6)"


@dataclass(frozen=True)
class Field:
    """One input column: its exact header in a workbook, its name in this library, and its type."""

    header: str
    name: str
    type: str

    @property
    def stored_name(self) -> str:
        """The column's name in the Parquet copy of the sheet."""
        return self.header.lower().replace(" ", "_")


@dataclass(frozen=True)
class Sheet:
    """A worksheet schema. `tab` is the sheet's exact name in a workbook; None means the first tab."""

    table: str
    tab: str | None
    fields: tuple[Field, ...]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_schema(self) -> str:
        return ", ".join(f"{field.stored_name} {field.type}" for field in self.fields)


# The three sheets of the supplier's monthly workbook.
LEASE_SHEET = Sheet(
    "lease_sheet",
    "Grunnlag_nols",
    (
        Field("kostsenter", "cost_center_key", NUMBER_TYPE),
        Field("RGNO", "vehicle", TEXT_TYPE),
        Field("IVNO", "invoice_no", NUMBER_TYPE),
        Field("Kodeforklaring", "charge_code", TEXT_TYPE),
        Field("PERIODE", "period", TEXT_TYPE),
        Field("IVAM", "billed_net", AMOUNT_TYPE),
        Field("MOMS", "vat", AMOUNT_TYPE),
        Field("IVAM_INK_MOMS", "billed_gross", AMOUNT_TYPE),
        Field("VTCD", "vat_code", CODE_TYPE),
        Field("CUNO", "customer_no", NUMBER_TYPE),
    ),
)
PASS_ON_SHEET = Sheet(
    "pass_on_sheet",
    "Grunnlag_pass_on",
    (
        Field("kostsenter", "cost_center_key", NUMBER_TYPE),
        Field("kundnr", "customer_no", NUMBER_TYPE),
        Field("picd", "charge_code", NUMBER_TYPE),
        Field("rgno", "vehicle", TEXT_TYPE),
        Field("piam", "billed_net", AMOUNT_TYPE),
        Field("pivt", "vat_code", CODE_TYPE),
        Field("piiv", "invoice_no", NUMBER_TYPE),
        Field("mvA", "vat", AMOUNT_TYPE),
    ),
)
VOUCHER_SHEET = Sheet(
    "voucher_sheet",
    "Konteringsbilag",
    (
        Field("kopcno", "cost_center_key", NUMBER_TYPE),
        Field("Kostsenter beskrivelse 3", "unit_no", NUMBER_TYPE),
    ),
)
DELIVERED_SHEETS = (LEASE_SHEET, PASS_ON_SHEET, VOUCHER_SHEET)

# The account mappings that accountants maintain manually, and their pending changes.
ACCOUNT_FIELDS = (
    Field("Konto", "account", NUMBER_TYPE),
    Field("Kontonavn", "account_name", TEXT_TYPE),
    Field("Prosess", "process", NUMBER_TYPE),
    Field("Prosessnavn", "process_name", TEXT_TYPE),
    Field("Konto tekst", "account_text", TEXT_TYPE),
)
LEASE_ACCOUNTS = Sheet(
    "lease_accounts",
    None,
    (
        Field("Kodeforklaring", "charge_code", TEXT_TYPE),
        *ACCOUNT_FIELDS,
        Field("Periodisering", "accrual_note", TEXT_TYPE),
    ),
)
PASS_ON_ACCOUNTS = Sheet(
    "pass_on_accounts",
    None,
    (
        Field("picd", "charge_code", NUMBER_TYPE),
        Field("pids", "charge_desc", TEXT_TYPE),
        *ACCOUNT_FIELDS,
    ),
)
LEASE_ACCOUNT_CHANGES = Sheet(
    "lease_account_changes",
    None,
    (Field("Kodeforklaring", "charge_code", TEXT_TYPE), *ACCOUNT_FIELDS),
)

SHEET_POSITION_SCHEMA = "snapshot string, row_no bigint"
LISTING_SCHEMA = "snapshot string, run_date date, modified_at timestamp"
SITE_FILES_SCHEMA = "site_id bigint, folder string, file_name string, modified_at timestamp, content binary"

# The two subfolders of an office's input folder.
DATA_FOLDER = "data"
MAPPING_FOLDER = "mapping"

# Schema of the head office's postings. Site postings have an extra leading `site_id` column.
POSTINGS_SCHEMA = (
    "snapshot string, feed string, invoice_no bigint, line_no int, segment string, "
    f"account string, unit_no bigint, process string, comment string, net {TOTAL_TYPE}, vat {TOTAL_TYPE}, "
    f"gross {TOTAL_TYPE}, tax_code int, accrual_start string, accrual_periods int"
)
