-- One row per population, wallet and feature.
SELECT *
FROM (SELECT population, wallet, COLUMNS(* EXCLUDE (population, wallet))::DOUBLE
      FROM {population_features})
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (population, wallet))))
