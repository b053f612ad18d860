-- The model's features, the numeric ones first.
[
    'age_tit', 'ressource', 'ancien_banc_tit', 'mrev_tit', 'ancien_prof_tit', 'zcom_sr_cl_mimpots', 'charge',
    'ratio_ress_rav', 'mclfchab1_l', 'csp_tit_worker', 'csp_tit_others', 'mclfchab1_p', 'mclfchab1_f', 'mclfcsitfam_k',
    'mclfcsitfam_m', 'csp_tit_managerial_position', 'mclfcsitfam_others', 'csp_tit_retired', 'mclfchab1_others'
]
