SELECT app_id, if(year(gen_demande) = 2016, 'monitoring', 'model') AS set_name, gen_demande, horizon_activ, bp
FROM @derived
WHERE eligible AND gen_demande BETWEEN DATE '2014-05-01' AND DATE '2016-12-01'
