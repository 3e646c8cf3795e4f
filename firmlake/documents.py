"""Mappings from upstream JSON paths to columns. Keys keep their upstream spelling."""

from firmlake.functions.json import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    PRESENT,
    TEXT,
    Field,
)

# The organisation number that identifies a document's company or workplace.
ORG_ID = Field("org_id", "organisasjonsnummer", TEXT)

# A company in the register.
ENTITY = (
    ORG_ID,
    Field("name", "navn", TEXT),
    Field("legal_form", "organisasjonsform.kode", TEXT),
    Field("industry_code", "naeringskode1.kode", TEXT),
    Field("industry_text", "naeringskode1.beskrivelse", TEXT),
    Field("sector_code", "institusjonellSektorkode.kode", TEXT),
    Field("municipality_code", "forretningsadresse.kommunenummer", TEXT),
    Field("municipality", "forretningsadresse.kommune", TEXT),
    Field("employees", "antallAnsatte", INT),
    Field("has_employee_count", "harRegistrertAntallAnsatte", BOOLEAN),
    Field("founded_on", "stiftelsesdato", DATE),
    Field("registered_on", "registreringsdatoEnhetsregisteret", DATE),
    Field("last_accounts_year", "sisteInnsendteAarsregnskap", INT),
    Field("bankrupt", "konkurs", BOOLEAN),
    Field("in_liquidation", "underAvvikling", BOOLEAN),
    Field(
        "in_forced_liquidation", "underTvangsavviklingEllerTvangsopplosning", BOOLEAN
    ),
    Field("in_vat_register", "registrertIMvaregisteret", BOOLEAN),
    Field("in_business_register", "registrertIForetaksregisteret", BOOLEAN),
    Field("in_group", "erIKonsern", BOOLEAN),
    Field("has_website", "hjemmeside", PRESENT),
)

# A workplace: one location of a company, with its own organisation number.
SUB_ENTITY = (
    ORG_ID,
    Field("name", "navn", TEXT),
    Field("parent_org_id", "overordnetEnhet", TEXT),
    Field("industry_code", "naeringskode1.kode", TEXT),
    Field("employees", "antallAnsatte", INT),
    Field("started_on", "oppstartsdato", DATE),
    Field("postal_code", "beliggenhetsadresse.postnummer", TEXT),
    Field("municipality_code", "beliggenhetsadresse.kommunenummer", TEXT),
    Field("municipality", "beliggenhetsadresse.kommune", TEXT),
)

_RESULT = "resultatregnskapResultat"
_EQUITY = "egenkapitalGjeld.egenkapital"
_DEBT = "egenkapitalGjeld.gjeldOversikt"

# An annual statement. "regnkapsprinsipper" and "sumInnskuttEgenkaptial" are misspelt upstream.
STATEMENT = (
    Field("accounts_type", "regnskapstype", TEXT),
    Field("accounts_id", "id", BIGINT),
    Field("journal_no", "journalnr", TEXT),
    Field("period_start", "regnskapsperiode.fraDato", DATE),
    Field("period_end", "regnskapsperiode.tilDato", DATE),
    Field("currency", "valuta", TEXT),
    Field("layout", "oppstillingsplan", TEXT),
    Field("liquidation_accounts", "avviklingsregnskap", BOOLEAN),
    Field("small_company", "regnkapsprinsipper.smaaForetak", BOOLEAN),
    Field("accounting_rules", "regnkapsprinsipper.regnskapsregler", TEXT),
    Field("unaudited", "revisjon.ikkeRevidertAarsregnskap", BOOLEAN),
    Field("is_parent", "virksomhet.morselskap", BOOLEAN),
    Field(
        "revenue",
        f"{_RESULT}.driftsresultat.driftsinntekter.sumDriftsinntekter",
        DOUBLE,
    ),
    Field("operating_profit", f"{_RESULT}.driftsresultat.driftsresultat", DOUBLE),
    Field("pretax_profit", f"{_RESULT}.ordinaertResultatFoerSkattekostnad", DOUBLE),
    Field("net_profit", f"{_RESULT}.aarsresultat", DOUBLE),
    Field("assets", "eiendeler.sumEiendeler", DOUBLE),
    Field("fixed_assets", "eiendeler.anleggsmidler.sumAnleggsmidler", DOUBLE),
    Field("current_assets", "eiendeler.omloepsmidler.sumOmloepsmidler", DOUBLE),
    Field("equity", f"{_EQUITY}.sumEgenkapital", DOUBLE),
    Field(
        "paid_in_equity",
        f"{_EQUITY}.innskuttEgenkapital.sumInnskuttEgenkaptial",
        DOUBLE,
    ),
    Field(
        "retained_equity",
        f"{_EQUITY}.opptjentEgenkapital.sumOpptjentEgenkapital",
        DOUBLE,
    ),
    Field("liabilities", f"{_DEBT}.sumGjeld", DOUBLE),
    Field("current_liabilities", f"{_DEBT}.kortsiktigGjeld.sumKortsiktigGjeld", DOUBLE),
    Field(
        "long_term_liabilities", f"{_DEBT}.langsiktigGjeld.sumLangsiktigGjeld", DOUBLE
    ),
    Field("equity_and_liabilities", "egenkapitalGjeld.sumEgenkapitalGjeld", DOUBLE),
)

# One role in a role group, held by a person or by a company.
ROLE = (
    Field("role_type", "type.kode", TEXT),
    Field("position", "rekkefolge", INT),
    Field("first_name", "person.navn.fornavn", TEXT),
    Field("middle_name", "person.navn.mellomnavn", TEXT),
    Field("last_name", "person.navn.etternavn", TEXT),
    Field("person_born_on", "person.fodselsdato", DATE),
    Field("person_deceased", "person.erDoed", BOOLEAN),
    Field("holder_org_id", "enhet.organisasjonsnummer", TEXT),
    Field("resigned", "fratraadt", BOOLEAN),
)

# A change feed event.
CHANGE = (
    Field("update_id", "oppdateringsid", BIGINT),
    Field("changed_at", "dato", TIMESTAMP),
    ORG_ID,
    Field("change_type", "endringstype", TEXT),
)
