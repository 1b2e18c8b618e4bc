-- Agency employees from the landed lists, latest response per employee.
WITH r AS (
    SELECT response_id, unnest(json_transform(body, '{"agencyEmployees":[{"uid":"VARCHAR","agencyUid":"VARCHAR","firstName":"VARCHAR","lastName":"VARCHAR","email":"VARCHAR","role":"VARCHAR","phoneNumber":"VARCHAR"}]}').agencyEmployees) AS e,
           generate_subscripts(json_transform(body, '{"agencyEmployees":["JSON"]}').agencyEmployees, 1) AS pos
    FROM api_responses WHERE endpoint = 'employees' AND status = 200 AND body IS NOT NULL
)
SELECT e.uid AS employee_id, e.agencyUid AS agency_id,
       COALESCE(e.firstName, '') || ' ' || COALESCE(e.lastName, '') AS full_name,
       e.email, e.role, e.phoneNumber AS phone
FROM r QUALIFY row_number() OVER (PARTITION BY e.uid ORDER BY response_id DESC, pos DESC) = 1
