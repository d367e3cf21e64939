SELECT decade + 1 AS band_order, if(decade = 8, '80+', format('{}-{}', decade * 10, decade * 10 + 9)) AS age_band
FROM range(9) AS decades(decade)
