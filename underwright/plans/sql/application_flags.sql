SELECT
    app_id,
    array_to_string([coalesce(part::VARCHAR, 'nan') FOR part IN [tdprnfoy, tdprncont, tdprncarte, tdprndt]], ' ')
        AS nodos,
    entite, decision AS decision_finale,
    if(decision = 'ACP', 1, 0) AS acp, if(decision = 'SS', 1, 0) AS ss, if(decision = 'REF', 1, 0) AS ref,
    (datrans IS NOT NULL)::INT AS flag_ctx, 1 - bp AS defaut_b, if(hmin_r3_min <= 12, 1, 0) AS defaut_c, 1 - bp AS mp,
    bp
FROM @derived
