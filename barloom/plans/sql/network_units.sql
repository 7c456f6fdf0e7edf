-- The usable networks, with each unit as the list of its input weights followed by its bias.
SELECT symbol,
       [weights[1 + unit : 420 : 70] FOR unit IN range(70)] AS first_layer,
       [weights[421 + unit : 2905 : 35] FOR unit IN range(35)] AS second_layer,
       weights[2906 : 2941] AS output_unit
FROM networks
WHERE len(weights) = 2941 AND len([weight FOR weight IN weights IF isfinite(weight)]) = 2941
