WITH signed AS (
    SELECT card.* REPLACE (
               coalesce(signoff.approver_name, card.approved_by) AS approved_by,
               coalesce(signoff.risk_classification, card.risk_classification) AS risk_classification
           ),
           signoff_id, signed_at
    FROM model_card AS card
    LEFT JOIN model_signoffs AS signoff
        ON signoff.project_name = card.project_name
        AND signoff.model_version = card.model_version
        AND replace(approver_name, ' ', '') != ''
        AND coalesce(signoff.risk_classification, 'Standard') IN ('Standard', 'Elevated')
        AND signed_at >= trained_at
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY signed_at DESC, signoff_id DESC) = 1
),
marked AS (
    SELECT *, coalesce(replace(approved_by, ' ', '') != '', false) AS approved FROM signed
)
SELECT * EXCLUDE (approved),
       approved AND row_number() OVER (
           PARTITION BY project_name, approved ORDER BY trained_at DESC NULLS LAST, model_id DESC
       ) = 1 AS in_force
FROM marked
