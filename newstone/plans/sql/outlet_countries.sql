SELECT domain, countrycode, cnt FROM main_countries
