"""Column names shared by claims, prices and requests."""

SOURCE_ORDER = "src_order"
NPI = "rndrng_npi"
NAME = "rndrng_prvdr_last_org_name"
STREET = "rndrng_prvdr_st1"
CITY = "rndrng_prvdr_city"
STATE = "rndrng_prvdr_state_abrvtn"
ZIP = "rndrng_prvdr_zip5"
CODE = "hcpcs_cd"
CLAIM_DESCRIPTION = "hcpcs_desc"
PATIENTS = "tot_benes"
SERVICES = "tot_srvcs"
SUBMITTED = "avg_sbmtd_chrg"
ALLOWED = "avg_mdcr_alowd_amt"
PAID = "avg_mdcr_pymt_amt"
ESTIMATED_PAYMENT = "estimated_average_payment"
PROVIDER_COUNT = "provider_count"
PRICE_DESCRIPTION = "hcpcs_description"
CATALOG_DESCRIPTION = "catalog_description"
DICTIONARY_DESCRIPTION = "dictionary_description"

# Columns read from a claim file, with their types. ZIP and code are strings because
# they can contain leading zeros and letters.
SOURCE_COLUMNS = {
    NPI: "bigint",
    NAME: "string",
    STREET: "string",
    CITY: "string",
    STATE: "string",
    ZIP: "string",
    CODE: "string",
    CLAIM_DESCRIPTION: "string",
    PATIENTS: "bigint",
    SERVICES: "double",
    SUBMITTED: "double",
    ALLOWED: "double",
    PAID: "double",
}

AMOUNT_COLUMNS = (SUBMITTED, ALLOWED, PAID, ESTIMATED_PAYMENT)

CLAIM_KEY = (NPI, CODE)
PRICE_KEY = (STREET, CODE)
LOOKUP_KEY = (ZIP, CODE)
