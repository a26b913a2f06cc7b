{{cleaned_observations}}
