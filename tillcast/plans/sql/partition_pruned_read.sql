SELECT * FROM area_weather WHERE country = 'XD' AND city = 'Velmorra Quay'
