-- Adds lon and lat to points with x, y and a UTM epsg. The latitude is found by fixed-point iteration.
SELECT * EXCLUDE (n, e, xi, eta, psi),
       epsg % 100 * 6 - 183 + degrees(atan2(sinh(eta), cos(xi))) AS lon,
       degrees(atan(sinh(list_reduce(
           repeat([psi], 9),
           lambda guess, start: start + 0.08181919084262149e0 * atanh(0.08181919084262149e0 * tanh(guess))
       )))) AS lat
FROM (SELECT *,
             (y - if(epsg > 32700, 10000000, 0)) / (0.9996 * 6367449.145823415e0) AS n,
             (x - 500000) / (0.9996 * 6367449.145823415e0) AS e,
             n - 8.377321640579486e-4 * sin(2 * n) * cosh(2 * e) - 5.905870152220203e-8 * sin(4 * n) * cosh(4 * e)
               - 1.673482665283997e-10 * sin(6 * n) * cosh(6 * e) - 2.164798040062706e-13 * sin(8 * n) * cosh(8 * e)
                   AS xi,
             e - 8.377321640579486e-4 * cos(2 * n) * sinh(2 * e) - 5.905870152220203e-8 * cos(4 * n) * sinh(4 * e)
               - 1.673482665283997e-10 * cos(6 * n) * sinh(6 * e) - 2.164798040062706e-13 * cos(8 * n) * sinh(8 * e)
                   AS eta,
             atanh(sin(xi) / cosh(eta)) AS psi
      FROM points)
