SELECT * FROM delivered_weather
