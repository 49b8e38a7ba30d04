SELECT city, round_even(round(100 * nps, 9), 0) / 100 AS nps FROM city_service
