-- Trailing 7-row mean of cases and deaths per 100,000 for G7 countries.
-- Rates sharing one population are averaged exactly as 100000*sum/(count*pop).
WITH r AS (
  SELECT location, date, new_cases, new_deaths, population, total_cases, total_deaths, iso_code,
         CASE WHEN population <> 0 THEN new_cases END AS c,
         CASE WHEN population <> 0 AND new_cases IS NOT NULL THEN population END AS pc,
         CASE WHEN population <> 0 THEN new_deaths END AS d,
         CASE WHEN population <> 0 AND new_deaths IS NOT NULL THEN population END AS pd
  FROM death_panel
  WHERE continent IS NOT NULL AND location IN ('Canada', 'United States', 'United Kingdom', 'France', 'Germany', 'Italy', 'Japan')
), w AS (
  SELECT location, date,
         SUM(c) OVER w AS sc, COUNT(c) OVER w AS nc, MIN(pc) OVER w AS lc, MAX(pc) OVER w AS hc,
         AVG(100000 * CAST(c AS DECIMAL(38, 12)) / pc) OVER w AS ac,
         SUM(d) OVER w AS sd, COUNT(d) OVER w AS nd, MIN(pd) OVER w AS ld, MAX(pd) OVER w AS hd,
         AVG(100000 * CAST(d AS DECIMAL(38, 12)) / pd) OVER w AS ad
  FROM r
  WINDOW w AS (PARTITION BY location ORDER BY date, new_cases NULLS FIRST, new_deaths NULLS FIRST, population NULLS FIRST, total_cases NULLS FIRST, total_deaths NULLS FIRST, iso_code NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT location, date AS record_date,
       CASE WHEN nc > 0 THEN CASE WHEN lc = hc THEN CAST(sign(sc) * sign(nc * lc) * ((20000000 * abs(CAST(sc AS HUGEINT)) + abs(nc * lc)) // (2 * abs(NULLIF(nc * lc, 0)))) AS DOUBLE) / 100
                                  ELSE CAST(round(ac, 2) AS DOUBLE) END END AS avg7_cases_per_100k,
       CASE WHEN nd > 0 THEN CASE WHEN ld = hd THEN CAST(sign(sd) * sign(nd * ld) * ((20000000 * abs(CAST(sd AS HUGEINT)) + abs(nd * ld)) // (2 * abs(NULLIF(nd * ld, 0)))) AS DOUBLE) / 100
                                  ELSE CAST(round(ad, 2) AS DOUBLE) END END AS avg7_deaths_per_100k
FROM w
ORDER BY location, record_date
