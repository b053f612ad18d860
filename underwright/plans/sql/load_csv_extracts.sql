SELECT
    line_id, status,
    field[1]::BIGINT AS tdprnfoy, field[2]::BIGINT AS tdprncont, field[3]::BIGINT AS tdprncarte,
    field[4]::BIGINT AS tdprndt, field[5]::INT AS tdprdcreat, field[6]::INT AS activite_date_min,
    field[7]::INT AS zcom_se_nsoc, field[8] AS tdprcposa, field[9] AS mouch_atena_fraudcode, field[10]::INT AS datrans,
    field[11]::INT AS mcliccsp__1, field[12]::INT AS mcliccsp__2, field[13]::DOUBLE AS mclimress__1,
    field[14]::DOUBLE AS mclimress__2, field[15] AS mclidnais__1, field[16] AS mclidnais__2,
    field[17] AS mclicancprof__1, field[18] AS mclicancprof__2, field[19]::DOUBLE AS mbqrbouvcpte__1,
    field[20]::DOUBLE AS mbqrbouvcpte__2, field[21]::DOUBLE AS mclfcanchab1, field[22]::DOUBLE AS mclfmallocfam,
    field[23]::DOUBLE AS mclfmalloclog, field[24]::DOUBLE AS mclfmfraisgard, field[25]::DOUBLE AS mcpfmmensres1,
    field[26]::DOUBLE AS mcpfmmensres2, field[27]::DOUBLE AS zcom_sr_cl_mimpots, field[28] AS mclfbenf,
    field[29]::BIGINT AS mdcomdma, field[30]::BIGINT AS mdprmdeco, field[31] AS mclfchab1, field[32] AS mclfcsitfam,
    field[33]::DOUBLE AS mdprbduree, field[34] AS mdprcprodcom, field[35] AS mdprctypeprod,
    field[36]::DOUBLE AS hmin_r1_min, field[37]::DOUBLE AS hmin_r2_min, field[38]::DOUBLE AS hmin_r3_min,
    field[39]::DOUBLE AS hmin_r4_min, field[40]::DOUBLE AS hmin_r5_min, field[41]::DOUBLE AS hmin_r6_min,
    field[42]::DOUBLE AS hmin_ctx_min, field[43]::INT AS nb_obs
FROM @parsed_lines
