-- Adds x and y to points with lon, lat and a UTM epsg, by Krüger's series written out term by term.
SELECT * EXCLUDE (l, t, xi, eta),
       500000 + 0.9996 * 6367449.145823415e0 * (eta
           + 8.377318206244698e-4 * cos(2 * xi) * sinh(2 * eta) + 7.608527773572307e-7 * cos(4 * xi) * sinh(4 * eta)
           + 1.197645503329453e-9 * cos(6 * xi) * sinh(6 * eta) + 2.429170607201359e-12 * cos(8 * xi) * sinh(8 * eta)
           + 5.711757677865804e-15 * cos(10 * xi) * sinh(10 * eta)) AS x,
       if(epsg > 32700, 10000000, 0) + 0.9996 * 6367449.145823415e0 * (xi
           + 8.377318206244698e-4 * sin(2 * xi) * cosh(2 * eta) + 7.608527773572307e-7 * sin(4 * xi) * cosh(4 * eta)
           + 1.197645503329453e-9 * sin(6 * xi) * cosh(6 * eta) + 2.429170607201359e-12 * sin(8 * xi) * cosh(8 * eta)
           + 5.711757677865804e-15 * sin(10 * xi) * cosh(10 * eta)) AS y
FROM (SELECT *,
             radians(lon - (epsg % 100 * 6 - 183)) AS l,
             sinh(asinh(tan(radians(lat))) - 0.08181919084262149e0 * atanh(0.08181919084262149e0 * sin(radians(lat))))
                 AS t,
             atan2(t, cos(l)) AS xi,
             atanh(sin(l) / sqrt(1 + t * t)) AS eta
      FROM points)
