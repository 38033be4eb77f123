SELECT nucleoid, max(nucleo) AS nucleo FROM vagaporunidade GROUP BY nucleoid
