-- Whether a variable's gaps get its median.
variable IN (
    'age_tit', 'mrev_tit', 'ancien_banc_tit', 'ancien_prof_tit', 'ratio_ress_rav', 'ancbanc_tit', 'rav_rev', 'tx_edt'
)
