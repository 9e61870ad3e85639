-- Distinct CRM ids and link count per object of the (healthcare, provider) content type.
SELECT c.object_id, string_agg(DISTINCT c.crm_id, ',' ORDER BY c.crm_id) AS crm_ids,
       CAST(count(*) AS BIGINT) AS links
FROM crm_ids c JOIN content_types t ON t.id = c.content_type_id
WHERE t.app_label = 'healthcare' AND t.model = 'provider'
GROUP BY c.object_id
