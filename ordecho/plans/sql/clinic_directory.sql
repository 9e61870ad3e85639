-- Every clinic with its distinct CRM ids (clinic content type) and distinct vendor names.
WITH crm AS (
    SELECT c.object_id AS id, string_agg(DISTINCT c.crm_id, ',' ORDER BY c.crm_id) AS crm_ids
    FROM crm_ids c JOIN content_types t ON t.id = c.content_type_id
    WHERE t.app_label = 'healthcare' AND t.model = 'clinic' AND c.crm_id IS NOT NULL
    GROUP BY c.object_id
), vend AS (
    SELECT s.clinic_id AS id, string_agg(DISTINCT v.name, ',' ORDER BY v.name) AS vendors
    FROM clinic_emr_settings s JOIN emr_vendors v ON v.id = s.emr_vendor_id
    GROUP BY s.clinic_id
)
SELECT c.id, c.external_id, c.name, c.emr_enabled_on, crm.crm_ids, vend.vendors
FROM clinics c LEFT JOIN crm ON crm.id = c.id LEFT JOIN vend ON vend.id = c.id
