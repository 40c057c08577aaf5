FROM {levelled_scores} LEFT JOIN intervention_policies USING (policy_key) WHERE model = 'boosted'
