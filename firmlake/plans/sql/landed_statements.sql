-- Builds on: readable_responses
-- Every statement in the accounts responses, with or without a period end.
WITH lists AS (
    SELECT *, CASE json_type(j) WHEN 'OBJECT' THEN [j] ELSE json_extract(j, '$[*]') END AS items
    FROM readable_responses
    WHERE source = 'accounts'
), items AS (
    SELECT response_id, org_id, fetched_at, unnest(items) AS s,
        (generate_subscripts(items, 1) - 1)::INTEGER AS item_no
    FROM lists
), parts AS (
    SELECT *, json_extract(s, '$.resultatregnskapResultat') AS result,
        json_extract(s, '$.egenkapitalGjeld.egenkapital') AS own,
        json_extract(s, '$.egenkapitalGjeld.gjeldOversikt') AS debt
    FROM items
    WHERE json_type(s) = 'OBJECT'
)
SELECT s, response_id, item_no, org_id,
    TRY_CAST(regexp_extract(s ->> '$.regnskapsperiode.tilDato', '^\d{4}') AS INT) AS fiscal_year,
    coalesce(nullif(s ->> '$.regnskapstype', ''), 'SELSKAP') AS accounts_type,
    TRY_CAST(regexp_extract(s ->> '$.id', '^-?\d+$') AS BIGINT) AS accounts_id,
    s ->> '$.journalnr' AS journal_no,
    TRY_CAST(regexp_extract(s ->> '$.regnskapsperiode.fraDato', '^\d{4}-\d\d-\d\d$')
        AS DATE) AS period_start,
    TRY_CAST(regexp_extract(s ->> '$.regnskapsperiode.tilDato', '^\d{4}-\d\d-\d\d$')
        AS DATE) AS period_end,
    s ->> '$.valuta' AS currency,
    s ->> '$.oppstillingsplan' AS layout,
    TRY_CAST(regexp_extract(s ->> '$.avviklingsregnskap', '^(true|false)$')
        AS BOOLEAN) AS liquidation_accounts,
    TRY_CAST(regexp_extract(s ->> '$.regnkapsprinsipper.smaaForetak', '^(true|false)$')
        AS BOOLEAN) AS small_company,
    s ->> '$.regnkapsprinsipper.regnskapsregler' AS accounting_rules,
    TRY_CAST(regexp_extract(s ->> '$.revisjon.ikkeRevidertAarsregnskap', '^(true|false)$')
        AS BOOLEAN) AS unaudited,
    TRY_CAST(regexp_extract(s ->> '$.virksomhet.morselskap', '^(true|false)$')
        AS BOOLEAN) AS is_parent,
    TRY_CAST(result ->> '$.driftsresultat.driftsinntekter.sumDriftsinntekter' AS DOUBLE) AS revenue,
    TRY_CAST(result ->> '$.driftsresultat.driftsresultat' AS DOUBLE) AS operating_profit,
    TRY_CAST(result ->> '$.ordinaertResultatFoerSkattekostnad' AS DOUBLE) AS pretax_profit,
    TRY_CAST(result ->> '$.aarsresultat' AS DOUBLE) AS net_profit,
    TRY_CAST(s ->> '$.eiendeler.sumEiendeler' AS DOUBLE) AS assets,
    TRY_CAST(s ->> '$.eiendeler.anleggsmidler.sumAnleggsmidler' AS DOUBLE) AS fixed_assets,
    TRY_CAST(s ->> '$.eiendeler.omloepsmidler.sumOmloepsmidler' AS DOUBLE) AS current_assets,
    TRY_CAST(own ->> '$.sumEgenkapital' AS DOUBLE) AS equity,
    TRY_CAST(own ->> '$.innskuttEgenkapital.sumInnskuttEgenkaptial' AS DOUBLE) AS paid_in_equity,
    TRY_CAST(own ->> '$.opptjentEgenkapital.sumOpptjentEgenkapital' AS DOUBLE) AS retained_equity,
    TRY_CAST(debt ->> '$.sumGjeld' AS DOUBLE) AS liabilities,
    TRY_CAST(debt ->> '$.kortsiktigGjeld.sumKortsiktigGjeld' AS DOUBLE) AS current_liabilities,
    TRY_CAST(debt ->> '$.langsiktigGjeld.sumLangsiktigGjeld' AS DOUBLE) AS long_term_liabilities,
    TRY_CAST(s ->> '$.egenkapitalGjeld.sumEgenkapitalGjeld' AS DOUBLE) AS equity_and_liabilities,
    fetched_at
FROM parts
