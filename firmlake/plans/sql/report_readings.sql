-- Every amount that the newest delivery of each report page gives. Text is compared in lower case,
-- with one character for all that look alike.
WITH forms AS (
    SELECT translate(replace(lower(form), 'rn', 'm'), 'oøliå', '0011a') AS form, kind, meaning
    FROM (VALUES
        ('Resultatregnskap', 'title', 'SELSKAP'), ('Balanse', 'title', 'SELSKAP'),
        ('Konsernresultatregnskap', 'title', 'KONSERN'), ('Konsernbalanse', 'title', 'KONSERN'),
        ('Resultatregnskap konsern', 'title', 'KONSERN'), ('Balanse konsern', 'title', 'KONSERN'),
        ('Sum driftsinntekter', 'label', 'revenue'), ('Sum inntekter', 'label', 'revenue'),
        ('Driftsresultat', 'label', 'operating_profit'),
        ('Resultat før skattekostnad', 'label', 'pretax_profit'),
        ('Ordinært resultat før skattekostnad', 'label', 'pretax_profit'),
        ('Årsresultat', 'label', 'net_profit'), ('Sum eiendeler', 'label', 'assets'),
        ('Sum anleggsmidler', 'label', 'fixed_assets'),
        ('Sum omløpsmidler', 'label', 'current_assets'), ('Sum egenkapital', 'label', 'equity'),
        ('Sum innskutt egenkapital', 'label', 'paid_in_equity'),
        ('Sum opptjent egenkapital', 'label', 'retained_equity'),
        ('Sum gjeld', 'label', 'liabilities'),
        ('Sum kortsiktig gjeld', 'label', 'current_liabilities'),
        ('Sum langsiktig gjeld', 'label', 'long_term_liabilities'),
        ('Sum egenkapital og gjeld', 'label', 'equity_and_liabilities')
    ) AS known(form, kind, meaning)
), units AS (
    SELECT translate(lower(concat_ws(' ', opening, size, money)), 'oøli', '0011') AS form,
        struct_pack(scale, currency := replace(money, 'kroner', 'NOK')) AS unit
    FROM unnest(['Beløp i', 'Beløp i:']) AS a(opening),
        (VALUES (NULL, 1), ('hele', 1), ('tusen', 1e3), ('1000', 1e3), ('mill', 1e6), ('mill.', 1e6))
            AS b(size, scale),
        unnest(['NOK', 'USD', 'EUR', 'SEK', 'DKK', 'GBP', 'CAD', 'CHF', 'kroner']) AS c(money)
), pages AS (
    SELECT org_id, fiscal_year, page_no, string_split(
        translate(replace(lower(text), 'rn', 'm'), 'oøliå−' || chr(13) || chr(160), '0011a-  '),
        chr(10)) AS texts
    FROM report_pages
    QUALIFY row_number() OVER (
        PARTITION BY org_id, fiscal_year, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
), lines AS (
    SELECT * EXCLUDE (texts), generate_subscripts(texts, 1) AS line_no,
        regexp_split_to_array(trim(unnest(texts), ' ' || chr(9)), '[ \t]{2,}|\t') AS cells
    FROM pages
), classified AS (
    SELECT lines.*, kind, meaning, unit,
        cells[if(unit IS NULL, 1, 2):] AS rest, rest[1] = 'n0te' AS has_note,
        rest[if(has_note, 2, 1):] AS dates,
        CASE WHEN list_bool_and([regexp_full_match(d, '(\d\d\.\d\d\.)?\d{4}') FOR d IN dates])
            THEN {'has_note': has_note, 'years': [TRY_CAST(d[-4:] AS INTEGER) FOR d IN dates]}
        END AS heading
    FROM lines
    LEFT JOIN forms ON forms.form = cells[1]
    LEFT JOIN units ON units.form = cells[1]
), labelled AS (
    SELECT org_id, fiscal_year, page_no, line_no, meaning AS figure, cells[2:] AS amounts,
        last_value(if(kind = 'title', meaning, NULL) IGNORE NULLS) OVER above AS accounts_type,
        last_value(unit IGNORE NULLS) OVER above AS last_unit,
        last_value(heading IGNORE NULLS) OVER above AS last_heading
    FROM classified
    WINDOW above AS (PARTITION BY org_id, fiscal_year, page_no ORDER BY line_no)
    QUALIFY kind = 'label'
), cells AS (
    SELECT *, unnest(years) AS year, generate_subscripts(years, 1) AS cell_no,
        unnest(amounts[-len(years):]) AS cell
    FROM (SELECT *, last_heading.* FROM labelled)
    WHERE accounts_type IS NOT NULL AND list_contains(years, fiscal_year) AND (
        has_note AND len(amounts) = len(years) + 1
        OR len(amounts) = len(years) AND NOT (has_note AND regexp_full_match(amounts[1], '[1-9]\d?'))
    )
)
SELECT org_id, year, accounts_type, figure, last_unit.currency,
    [fiscal_year, page_no, line_no, cell_no] AS place,
    coalesce(last_unit.scale, 1) * if(cell = '-', '0', translate(cell, ',( .)', '.-'))::DOUBLE
        AS amount
FROM cells
WHERE year <= fiscal_year AND regexp_full_match(
    regexp_replace(cell, '(\d{1,3}([ .]\d{3})+|\d+)(,\d+)?', '9'), '-|-?9|\(9\)')
