WITH issuers AS (
    SELECT ticker, issuer_name,
        regexp_extract_all(
            lower(regexp_replace(issuer_name, '( plc)?( S\.A\.)?( ASA)?$', '')), '[\pL\pN]+'
        ) AS wanted
    FROM issuer_quotes
), pairs AS (
    SELECT *, (lower(name) = lower(issuer_name)) IS TRUE AS exact_match
    FROM issuers
    LEFT JOIN (SELECT *, regexp_extract_all(lower(name), '[\pL\pN]+') AS words FROM stored_entities)
        ON len(wanted) > 0 AND list_has_all(words, wanted)
)
SELECT ticker, issuer_name, least(count(org_id) OVER (PARTITION BY ticker), 5)::INT AS candidates,
    exact_match, org_id, name AS registered_name, legal_form
FROM pairs
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY exact_match DESC, org_id) = 1
