-- The number of cuts below x.
if(x IS NULL, NULL, coalesce(len([cut FOR cut IN cuts IF cut < x]), 0))
