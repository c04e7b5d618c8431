SELECT *, wthr_date AS date FROM weather
