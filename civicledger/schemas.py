"""Declared schemas of every input and output table.

Schemas are declared rather than inferred: inference costs an extra pass over
the data and cannot type a field that is null everywhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

FILINGS = T.StructType([
    T.StructField("filingNid", S),
    T.StructField("calculatedDate", S),
    T.StructField("specificationRef", T.StructType([T.StructField("name", S)])),
    T.StructField("filerMeta", T.StructType([
        T.StructField("filerId", S),
        T.StructField("commonName", S),
        T.StructField("strings", T.MapType(S, S)),
    ])),
    T.StructField("filingMeta", T.StructType([
        T.StructField("amendmentType", S),
        T.StructField("amendmentSequence", T.IntegerType()),
        T.StructField("startDate", S),
        T.StructField("endDate", S),
        T.StructField("legalFilingDate", S),
        T.StructField("legalFilingDateTime", S),
    ])),
])

TRANSACTION = T.StructType([
    T.StructField("tranId", S),
    T.StructField("entityCd", S),
    T.StructField("tranDate", S),
    T.StructField("tranCode", S),
    T.StructField("tranDscr", S),
    T.StructField("recType", S),
])

ADDRESS = T.StructType([
    T.StructField(n, S) for n in ("line1", "line2", "city", "state", "zip", "longitude", "latitude")
])

TRANSACTIONS = T.StructType([
    T.StructField("filingNid", S),
    T.StructField("filerNid", S),
    T.StructField("allNames", S),
    T.StructField("calculatedAmount", T.DecimalType(18, 2)),
    T.StructField("calTransactionType", S),
    T.StructField("transaction", TRANSACTION),
    T.StructField("addresses", T.ArrayType(ADDRESS)),
])

FILERS = T.StructType([
    T.StructField("filerNid", S),
    T.StructField("candidateName", S),
    T.StructField("registrations", T.MapType(S, S)),
])

ROSTER = T.StructType([
    T.StructField("filer_name", S),
    T.StructField("is_terminated", S),
    T.StructField("sos_id", S),
    T.StructField("type", S),
    T.StructField("local_agency_id", S),
    T.StructField("election_year", T.IntegerType()),
    T.StructField("candidate", S),
    T.StructField("contest", S),
    T.StructField("citywide", S),
    T.StructField("incumbent", S),
    T.StructField("start", T.DateType()),
    T.StructField("end", T.DateType()),
    T.StructField("is_winner", S),
    T.StructField("ballot_status", S),
])

EXPN_CODES = T.StructType([
    T.StructField("expn_code", S),
    T.StructField("description", S),
])

DEADLINES = T.StructType([
    T.StructField(n, T.DateType())
    for n in ("election_date", "report_period_start", "report_period_end", "filing_deadline")
])

V1_FILINGS = T.StructType([
    T.StructField("id", S),
    T.StructField("agency", T.IntegerType()),
    T.StructField("isEfiled", T.BooleanType()),
    T.StructField("hasImage", T.BooleanType()),
    T.StructField("filingDate", S),
    T.StructField("title", S),
    T.StructField("form", T.IntegerType()),
    T.StructField("filerName", S),
    T.StructField("filerLocalId", S),
    T.StructField("filerStateId", S),
    T.StructField("amendmentSequenceNumber", T.IntegerType()),
    T.StructField("amendedFilingId", S),
])

V1_TRANSACTIONS = T.StructType([
    T.StructField("filingId", S),
    T.StructField("filerLocalId", S),
    T.StructField("filerStateId", S),
    T.StructField("tran_Id", S),
    T.StructField("rec_Type", S),
    T.StructField("form_Type", S),
    T.StructField("transactionType", T.IntegerType()),
    T.StructField("entity_Cd", S),
    T.StructField("tran_NamL", S),
    T.StructField("tran_City", S),
    T.StructField("tran_ST", S),
    T.StructField("tran_Zip4", S),
    T.StructField("tran_Code", S),
    T.StructField("tran_Date", S),
    T.StructField("calculated_Date", S),
    T.StructField("calculated_Amount", T.DecimalType(18, 2)),
    T.StructField("memo_Code", T.BooleanType()),
])

# Stored table name -> declared schema.
TABLES = {
    "v2_filings": FILINGS,
    "v2_transactions": TRANSACTIONS,
    "v2_filers": FILERS,
    "roster": ROSTER,
    "expn_codes": EXPN_CODES,
    "deadlines": DEADLINES,
    "v1_filings": V1_FILINGS,
    "v1_transactions": V1_TRANSACTIONS,
}

# Column order of the published contributions table.
CONTRIBUTION_COLUMNS = (
    "tran_id", "filing_id", "filer_id", "filer_name", "committee_name", "contributor_name",
    "contributor_type", "contributor_category", "contributor_address", "contributor_location",
    "contributor_region", "city", "state", "zip_code", "amount", "receipt_date", "election_year",
    "office", "jurisdiction", "party",
)

# Column order of the published expenditures table: the configured fields,
# then the six columns both outputs share.
EXPENDITURE_FIELDS = (
    "filer_id", "filer_name", "recipient_name", "expenditure_type", "expenditure_description",
    "recipient_address", "recipient_location", "amount", "expenditure_date", "election_year",
    "office", "jurisdiction", "party",
)
COMMON_COLUMNS = ("city", "state", "zip_code", "committee_name", "filing_id", "tran_id")
EXPENDITURE_COLUMNS = EXPENDITURE_FIELDS + COMMON_COLUMNS

# Column order of the ledger.
LEDGER_COLUMNS = (
    "local_agency_id", "filer_id", "election_year", "filer_name", "filer_name_local",
    "jurisdiction", "office", "start_date", "end_date", "filer_nid", "filing_id", "filing_date",
    "filing_form", "committee_name", "tran_id", "contributor_name", "contributor_type",
    "contributor_category", "contributor_address", "city", "state", "zip_code",
    "contributor_region", "contributor_location", "amount", "receipt_date", "expn_code",
    "expenditure_description", "form", "party", "expenditure_type",
)
