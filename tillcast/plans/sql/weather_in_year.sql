SELECT *, wthr_date AS date FROM weather WHERE year(wthr_date) = 2022
