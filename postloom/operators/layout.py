"""Schema of the 37-column sheet that the accounting system imports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from postloom.books import invoice_key_columns


@dataclass(frozen=True)
class ImportColumn:
    """A column of the import sheet. `source` is the posting column that populates it, if any."""

    label: str
    name: str
    source: str | None = None

    @property
    def header(self) -> str:
        return f"{self.label} [{self.name}]"


# The accounting system requires these exact labels and this column order.
IMPORT_COLUMNS = (
    ImportColumn("Neste godkjenner", "NextApproverName"),
    ImportColumn("Balanserende segment", "Text61", "segment"),
    ImportColumn("Kontokode", "AccountCode", "account"),
    ImportColumn("Enhetsnummer", "CostCenterCode", "unit_no"),
    ImportColumn("Motpart", "Text69"),
    ImportColumn("Prosess", "Text25", "process"),
    ImportColumn("Prosjekt", "ProjectCode"),
    ImportColumn("Objekt", "Text21"),
    ImportColumn("Kommentar", "LastComment", "comment"),
    ImportColumn("Lastbærer", "Text29"),
    ImportColumn("Avgiftsprosent", "TaxPercent"),
    ImportColumn("Nettobeløp", "NetSum", "net"),
    ImportColumn("Avgiftsbeløp", "TaxSum", "vat"),
    ImportColumn("Bruttobeløp", "GrossSum", "gross"),
    ImportColumn("Avgiftskode", "TaxCode", "tax_code"),
    ImportColumn("Service", "Text65"),
    ImportColumn("Periodisering start", "Date1", "accrual_start"),
    ImportColumn("Antall perioder", "Num1", "accrual_periods"),
    ImportColumn("Siste godkjenner", "LatestApproverName"),
    ImportColumn("Siste kontrollør", "LatestReviewerName"),
    ImportColumn("Artikkel", "Text41"),
    ImportColumn("Hovedkategori", "Text37"),
    ImportColumn("Underkategori", "Text39"),
    ImportColumn("Brukstid År", "Text1"),
    ImportColumn("Brukstid Mnd", "Text2"),
    ImportColumn("Brukstid kommentar", "Text3"),
    ImportColumn("Tilknyttet Aktiva", "Text17"),
    ImportColumn("Nettobeløp (selskap)", "NetSumComp", "net"),
    ImportColumn("Bruttobeløp (selskap)", "GrossSumComp", "gross"),
    ImportColumn("Artikkel Beskrivelse", "Text42"),
    ImportColumn("Matchet nettobeløp", "MatchedNetSum"),
    ImportColumn("Matchet antall", "MatchedQuantity"),
    ImportColumn("Innkjøpsordrenummer", "OrderNumber"),
    ImportColumn("Ordrelinjernummer", "OrderRowNumber"),
    ImportColumn("Bestilt mengde", "Num10"),
    ImportColumn("Regnskapsår", "Text24"),
    ImportColumn("IC Partner", "Text49"),
)
# Maps each header to its source posting column, in the format that the file sinks expect.
IMPORT_SHEET = {column.header: column.source for column in IMPORT_COLUMNS}


def to_import_layout(postings: DataFrame) -> DataFrame:
    """Project postings onto the import schema, preceded by each line's key columns."""
    select_exprs = [
        f"{column.source or 'CAST(NULL AS string)'} AS {column.name}"
        for column in IMPORT_COLUMNS
    ]
    return postings.selectExpr(*invoice_key_columns(postings), "line_no", *select_exprs)
